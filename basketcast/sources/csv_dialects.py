"""Read delimited files by inferring the separator, header and column types.

Inference aggregates over all records instead of sampling, because values that contradict the first
lines tend to appear late in a large file.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.sources.delimited import DelimitedText, parse_record
from basketcast.sources.tables import create_local_table
from basketcast.sources.versions import resolve_read_path

# Candidate separators, in tie-breaking order.
SEPARATORS = {"comma": ",", "tab": "\t", "pipe": "|", "semicolon": ";"}
# Candidate column types, from narrowest to widest.
TYPES = ("bigint", "double", "string")

_STRING_TYPE_INDEX = TYPES.index("string")
_SEPARATOR_CHARS = "".join(SEPARATORS.values())
_QUOTED_FIELD = f'(?<![^{_SEPARATOR_CHARS}])"(?:[^"]++|"")*+"'
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"


class DetectedTable(NamedTuple):
    """A typed DataFrame with the detected separator name and whether a header was found."""

    rows: DataFrame
    separator: str
    has_header: bool


def scan_csv_with_inferred_dialect(
    spark: SparkSession, path: str
) -> DetectedTable | None:
    """Read CSV with an inferred dialect and schema, or return ``None`` if there are no records.

    ``path`` is a file or a directory of files in the same format. Each column gets the narrowest
    of ``TYPES`` that fits all its non-null values. Values such as ``007`` or ``+7``, which would
    lose their prefix in a numeric cast, are strings. Only empty fields are null.

    The first record is a header if it has no numeric values and either one of its values heads a
    numeric column, or all are non-empty, distinct and never repeated in their column. Unnamed
    columns default to ``V1``, ``V2`` and so on. An inconsistent field count is an error.
    """
    reader = DelimitedText(spark, resolve_read_path(spark, path), _SEPARATOR_CHARS)
    if (first_record := reader.first_record()) is None:
        return None
    separator, field_count = detect_separator(reader.records())
    separator_char = SEPARATORS[separator]
    columns = [f"V{i + 1}" for i in range(field_count)]

    first_row_df = create_local_table(spark, [(first_record,)], "record string")
    first_row_df = first_row_df.select(
        parse_record(columns, separator_char).alias("fields")
    ).select("fields.*")
    first_values, first_type_indices = first_row_df.select(
        F.array(*columns), F.array(*map(_infer_type_index, columns))
    ).first()
    may_be_header = any(first_values) and all(
        type_index == _STRING_TYPE_INDEX
        for value, type_index in zip(first_values, first_type_indices)
        if value is not None
    )

    body_df = reader.fields(columns, separator_char, may_be_header, checked=False)
    first_value_matches = (
        F.col(name) == F.lit(value) for name, value in zip(columns, first_values)
    )
    type_indices, first_value_repeats = body_df.agg(
        F.array(*(F.zeroifnull(F.max(_infer_type_index(name))) for name in columns)),
        F.bool_or(F.array_contains(F.array(*first_value_matches), True)),
    ).first()
    heads_numeric_column = any(
        value and type_index != _STRING_TYPE_INDEX
        for value, type_index in zip(first_values, type_indices)
    )
    has_unique_names = (
        all(first_values)
        and len(set(first_values)) == field_count
        and not first_value_repeats
    )
    has_header = may_be_header and (heads_numeric_column or has_unique_names)

    if not has_header:
        type_indices = list(map(max, type_indices, first_type_indices))
    names = _normalize_column_names(first_values, columns) if has_header else columns
    typed_cols = (
        F.col(column).cast(TYPES[type_index])
        for column, type_index in zip(columns, type_indices)
    )
    # If the header needed no normalization, every other file in the directory must match it.
    fields_df = reader.fields(
        names, separator_char, has_header, checked=names == first_values
    ).toDF(*columns)
    return DetectedTable(
        fields_df.select(*typed_cols).toDF(*names), separator, has_header
    )


def detect_separator(records_df: DataFrame) -> tuple[str, int]:
    """Return the name of the separator with the most consistent field count, and that count.

    A separator that splits most ``record`` values ranks above one that leaves them unsplit. Ties go
    to the one that yields more numeric fields, so ``7;salt, fine`` parses as an ID and a name.
    """
    record = F.col("record")
    masked_record = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_FIELD, "q")
    )
    masked_df = records_df.select(masked_record.otherwise(record).alias("record"))
    field_counts = (
        F.octet_length(record)
        - F.octet_length(F.replace(record, F.lit(separator_char)))
        + 1
        for separator_char in _SEPARATOR_CHARS
    )
    separator_stats_df = (
        masked_df.groupBy(
            *(
                field_count.alias(name)
                for field_count, name in zip(field_counts, SEPARATORS)
            )
        )
        .count()
        .unpivot("count", list(SEPARATORS), "separator", "width")
        .groupBy("separator", "width")
        .agg(F.sum("count").alias("agreeing"))
        .groupBy("separator")
        .agg(F.max(F.struct("agreeing", "width")), F.sum("agreeing"))
    )
    scores, modal_field_counts = {}, {}
    for name, (match_count, field_count), total_count in separator_stats_df.collect():
        scores[name], modal_field_counts[name] = (
            field_count > 1 and 2 * match_count > total_count,
            match_count,
        ), field_count
    candidates = [name for name in SEPARATORS if scores[name] == max(scores.values())]
    if len(candidates) > 1:
        numeric_counts = masked_df.agg(
            *(_count_numeric_fields(name).alias(name) for name in candidates)
        ).first()
        candidates.sort(key=lambda name: -numeric_counts[name])
    return candidates[0], modal_field_counts[candidates[0]]


def _count_numeric_fields(separator: str) -> Column:
    fields = F.split("record", f"[{SEPARATORS[separator]}]")
    return F.sum(F.size(F.filter(fields, lambda field: field.rlike(_NUMBER_PATTERN))))


def _infer_type_index(name: str) -> Column:
    """Return the ``TYPES`` index of the narrowest type for each value. Null fits any type."""
    value = F.col(name)
    is_integer = value.try_cast("bigint").cast("string") == value
    is_finite = value.rlike(_NUMBER_PATTERN) & (
        F.abs(value.try_cast("double")) < float("inf")
    )
    return (
        F.when(value.isNull() | is_integer, 0)
        .when(is_finite, 1)
        .otherwise(_STRING_TYPE_INDEX)
    )


def _normalize_column_names(
    header: Sequence[str | None], defaults: Sequence[str]
) -> list[str]:
    """Fill blank header names with defaults and add a suffix to case-insensitive duplicates."""
    names = {}
    for header_name, default in zip(header, defaults):
        name = header_name or default
        while name.lower() in names:
            name += f"_{default}"
        names[name.lower()] = name
    return list(names.values())
