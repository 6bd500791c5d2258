"""Lossless reading and writing of CSV files with a header row and standard quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketcast.session import map_concurrently
from basketcast.sources.delimited import QUOTING, DelimitedText
from basketcast.sources.schemas import BASKETS, TABLE_SCHEMAS
from basketcast.sources.single_file import write_csv_file
from basketcast.sources.tables import Tables, open_tables, store_table
from basketcast.sources.versions import published, resolve_read_path
from basketcast.sources.workspace import materialize

# The six inputs of a prediction run, each mapped to the name of its CSV file or directory.
INPUT_FILES = {
    "aisles": "aisles.csv",
    "departments": "departments.csv",
    "products": "products.csv",
    "order_headers": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
}

SUBMISSION_FILE = "submit.csv"

# Other tools cannot split multiline CSV, so keep each file small enough for a single task.
_MAX_FILE_ROWS = 2_000_000


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header row, inferring types from all rows if no schema is given.

    Empty fields are null, as is ``NA`` in a numeric column; a quoted empty field is an empty
    string. A malformed row or a header that does not match the schema fails the job instead of
    producing nulls. Files are split across tasks even if quoted fields contain line breaks.
    """
    path = resolve_read_path(spark, path)
    if schema and len(_get_numeric_fields(schema)) == len(schema):
        reader = spark.read.options(
            **QUOTING, header=True, mode="FAILFAST", enforceSchema=False
        )
        return reader.csv(path, schema, nullValue="NA")

    text_reader = DelimitedText(spark, path)
    if schema is None:
        schema = text_reader.infer_schema(null_marker="NA")
    # Spark applies one null marker to all columns. Read without one to preserve string values,
    # then cast the numeric columns.
    numeric_cols = {
        field.name: _to_number(field) for field in _get_numeric_fields(schema)
    }
    return text_reader.fields(schema.names).withColumns(numeric_cols)


def write_csv(df: DataFrame, folder: str, name: str, compression: str = "none") -> str:
    """Publish ``df`` as CSV files in ``<folder>/<name>`` and return that path."""
    with published(df.sparkSession, f"{folder}/{name}") as path:
        writer = df.write.options(
            **QUOTING, header=True, maxRecordsPerFile=_MAX_FILE_ROWS
        )
        writer.csv(path, compression=compression)
    return f"{folder}/{name}"


def write_baskets(baskets_df: DataFrame, folder: str) -> DataFrame:
    """Write ``baskets.csv`` and read it back. In file name order, rows are sorted by order ID."""
    # Baskets are expensive to compute, and a sort reads its input twice (first to sample ranges).
    materialized_df = materialize(baskets_df.select(*BASKETS.names), "baskets")
    path = write_csv(materialized_df.orderBy("order_id"), folder, "baskets.csv")
    return scan_csv(baskets_df.sparkSession, path, BASKETS)


def write_submission(baskets_df: DataFrame, folder: str) -> str:
    """Write materialized baskets to a single sorted ``submit.csv`` with all strings quoted."""
    submission_df = baskets_df.select(*BASKETS.names)
    path = f"{folder}/{SUBMISSION_FILE}"
    return write_csv_file(
        submission_df, path, ["order_id"], quote_text=True, quote_names=True
    )


def write_features(features_df: DataFrame, folder: str, compress: bool = False) -> str:
    """Write a feature table as ``features.csv``, for tools that do not read Parquet.

    If ``compress`` is set, the part files are gzipped.
    """
    return write_csv(
        features_df, folder, "features.csv", "gzip" if compress else "none"
    )


def open_csv_inputs(spark: SparkSession, folder: str) -> Tables:
    """Lazily load the six CSV inputs from ``folder``, using the names in ``INPUT_FILES``."""
    return Tables(
        lambda name: scan_csv(
            spark, f"{folder}/{INPUT_FILES[name]}", TABLE_SCHEMAS[name]
        )
    )


def export_csv_inputs(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write the six inputs in the format that ``open_csv_inputs`` reads."""
    map_concurrently(
        spark,
        lambda name: write_csv(tables.load(name), folder, INPUT_FILES[name]),
        INPUT_FILES,
    )


def import_csv_inputs(
    spark: SparkSession, csv_folder: str, table_folder: str
) -> Tables:
    """Parse the six CSV inputs once and store them as typed Parquet tables."""
    csv_tables = open_csv_inputs(spark, csv_folder)
    map_concurrently(
        spark,
        lambda name: store_table(csv_tables.load(name), table_folder, name),
        INPUT_FILES,
    )
    return open_tables(spark, table_folder)


def _get_numeric_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, StringType)]


def _to_number(field: StructField) -> Column:
    quoted_col = f"`{field.name}`"
    sql_type = field.dataType.simpleString()
    cast_expr = f"coalesce(try_cast({quoted_col} AS {sql_type}), raise_error('Malformed {sql_type}: ' || {quoted_col}))"
    return F.expr(f"CASE WHEN {quoted_col} NOT IN ('', 'NA') THEN {cast_expr} END")
