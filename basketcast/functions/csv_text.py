"""Strict parsing and lossless formatting of individual CSV records in a string column.

Spark's built-in CSV functions tolerate malformed quoting and accept non-ASCII digits. Such records
are most likely corrupt, so these expressions reject them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"\A *+-?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z"


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them; return null if the quoting is malformed.

    A field must either be enclosed in double quotes, with inner quotes escaped by doubling, or
    contain no quotes or commas.
    """
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, _unquote)
    )


def is_missing(field: Column) -> Column:
    """Check whether a field is a null marker."""
    return field.isin(*NULL_MARKERS)


def is_number(field: Column) -> Column:
    """Check whether a field is an ASCII decimal number of any length.

    The minus sign and fractional part are optional. Leading and trailing spaces are ignored.
    """
    return field.rlike(_DECIMAL_PATTERN)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``; return null if it is missing, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(~is_missing(field), field)
    number = field.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return F.when(is_number(field) & (F.abs(number) < float("inf")), number)
    return F.when(field.rlike(_INTEGER_PATTERN), number)


def format_record(
    schema: StructType, separator: str = ",", quote_text: bool = False
) -> Column:
    """Format a row as a CSV record, with nulls as empty fields and no scientific notation.

    Strings are quoted if they are empty or contain the separator, a quote or a line break.
    ``quote_text`` quotes all strings but leaves numbers unquoted, which Spark's writer cannot do.
    """

    def format_field(field: StructField) -> Column:
        value = F.col(quoted_name(field.name))
        if isinstance(field.dataType, DoubleType):
            return _format_plain_decimal(value)
        if not isinstance(field.dataType, StringType):
            return value.cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = value.rlike(rf'\A\z|["\r\n\x{ord(separator):02x}]')
        return quoted if quote_text else F.when(needs_quotes, quoted).otherwise(value)

    return F.concat_ws(
        separator, *(F.coalesce(format_field(field), F.lit("")) for field in schema)
    )


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so that it can contain special characters."""
    return "`{}`".format(name.replace("`", "``"))


def _format_plain_decimal(number: Column) -> Column:
    """Format a double with round-trip precision and no scientific notation."""
    default_text = number.cast("string")
    fixed_point_text = F.regexp_replace(
        F.format_string("%.325f", number), r"(?<!\.)0+\z", ""
    )
    return F.when(default_text.contains("E"), fixed_point_text).otherwise(default_text)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
