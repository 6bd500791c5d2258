"""Ingest raw deliveries, which have one row per CSV line and may contain malformed records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from basketcast.functions import csv_text
from basketcast.sources import schemas
from basketcast.sources.tables import read_table, store_table


class Layout(NamedTuple):
    """The schema, validation rules and target table for a delivered file."""

    file_name: str
    table: str
    schema: StructType
    required: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        """The header line, which may be repeated anywhere in a delivery."""
        return ",".join(self.schema.names)


ORDERS = Layout(
    "orders.csv",
    "delivered_orders",
    schemas.ORDER_HEADERS,
    required=("order_id", "user_id", "eval_set", "order_number"),
)
ORDER_LINES = Layout(
    "order_lines.csv",
    "delivered_lines",
    schemas.ORDER_LINES,
    required=("order_id", "product_id", "reordered"),
    flags=("reordered",),
)
CATALOG_CHANGES = Layout(
    "products.csv",
    "delivered_products",
    schemas.PRODUCTS,
    required=("product_id", "aisle_id", "department_id"),
)
LAYOUTS = (ORDERS, ORDER_LINES, CATALOG_CHANGES)


class IngestionResult(NamedTuple):
    """A file's typed ``accepted`` records, and its ``rejected`` records with raw text and error."""

    accepted: DataFrame
    rejected: DataFrame

    def ledger(self) -> DataFrame:
        """Return one row per record with an ``is_valid`` flag. Invalid records have null fields."""
        data_cols = self.accepted.drop("record_id").columns
        valid_df = self.accepted.select(
            "record_id", F.lit(True).alias("is_valid"), *data_cols
        )
        invalid_df = self.rejected.select("record_id", F.lit(False).alias("is_valid"))
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def split_records(records_df: DataFrame, *layouts: Layout) -> DataFrame:
    """Split the lines of the layouts' files into ``fields``, dropping blank and header lines."""
    line = csv_text.strip_carriage_return(F.col("record_text"))
    header = _lookup_by_file_name(
        {layout.file_name: layout.header for layout in layouts}
    )
    is_selected_file = F.col("file_name").isin([layout.file_name for layout in layouts])
    # The explode blocks predicate pushdown, so downstream filters do not each re-split the line.
    fields = F.explode_outer(F.array(csv_text.split_fields(line)))
    return records_df.where(
        is_selected_file & (line != "") & (line != header)
    ).withColumn("fields", fields)


def parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse data lines into typed fields. ``problem`` holds the first validation error, or null."""
    fields = F.col("fields")
    raw_values = {
        name: F.get(fields, index) for index, name in enumerate(layout.schema.names)
    }
    typed_df = split_records(records_df, layout).withColumns(
        {
            column.name: csv_text.parse_field(raw_values[column.name], column.dataType)
            for column in layout.schema
        }
    )
    error = F.when(fields.isNull(), "broken quoting")
    error = error.when(F.size(fields) != len(raw_values), "wrong number of fields")
    for name, raw_value in raw_values.items():
        error = error.when(
            F.col(name).isNull() & ~csv_text.is_missing(raw_value), f"bad {name}"
        )
    for name in layout.required:
        error = error.when(F.col(name).isNull(), f"missing {name}")
    for name in layout.flags:
        error = error.when(~F.col(name).isin(0, 1), f"{name} is not 0 or 1")
    return typed_df.select(
        "record_id", *raw_values, "record_text", error.alias("problem")
    )


def ingest_records(
    records_df: DataFrame, layout: Layout, folder: str
) -> IngestionResult:
    """Parse a file's records into ``<table>.parquet`` in one pass, partitioned by status.

    ``status=accepted`` holds the typed rows; ``status=rejected`` holds invalid rows with raw text.
    """
    is_valid = F.col("problem").isNull()
    validated_df = parse_records(records_df, layout).withColumns(
        {
            "record_text": F.when(~is_valid, F.col("record_text")),
            "status": F.when(is_valid, "accepted").otherwise("rejected"),
        }
    )
    store_table(validated_df, folder, layout.table, "status")
    return read_ingestion_result(records_df.sparkSession, layout, folder)


def read_ingestion_result(
    spark: SparkSession, layout: Layout, folder: str
) -> IngestionResult:
    """Read the accepted and rejected records written by ``ingest_records``."""
    metadata_schema = StructType.fromDDL(
        "record_text string, problem string, status string"
    )
    schema = StructType(
        [schemas.CSV_RECORDS["record_id"], *layout.schema, *metadata_schema]
    )
    stored_df = read_table(spark, folder, layout.table, schema)
    return IngestionResult(
        stored_df.where(F.col("status") == "accepted").select(
            "record_id", *layout.schema.names
        ),
        stored_df.where(F.col("status") == "rejected").select(
            "record_id", "record_text", "problem"
        ),
    )


def get_latest_records(accepted_df: DataFrame, key: str) -> DataFrame:
    """Return the latest accepted record for each key by arrival order, without ``record_id``."""
    fields = F.struct(*accepted_df.drop("record_id").columns)
    return (
        accepted_df.groupBy(key)
        .agg(F.max_by(fields, "record_id").alias("row"))
        .select("row.*")
    )


def infer_types(records_df: DataFrame) -> DataFrame:
    """Count values by type and infer the narrowest common type for each field of each file.

    Lines with malformed quoting or the wrong field count are unusable for inference and skipped.
    """
    field_count = _lookup_by_file_name(
        {layout.file_name: len(layout.schema) for layout in LAYOUTS}
    )
    raw_value = F.col("text")
    long_value = F.col("whole")
    values_df = (
        split_records(records_df, *LAYOUTS)
        .where(F.size("fields") == field_count)
        .select("file_name", F.posexplode("fields").alias("place", "text"))
        .withColumn("whole", csv_text.parse_field(raw_value, LongType()))
    )
    value_type = (
        F.when(long_value.try_cast(IntegerType()).isNotNull(), "int")
        .when(long_value.isNotNull(), "bigint")
        .when(csv_text.is_missing(raw_value), "null")
        .when(csv_text.is_number(raw_value), "double")
        .otherwise("string")
    )

    def count_of_type(*type_names: str) -> Column:
        return F.count_if(F.col("kind").isin(*type_names))

    inferred_type = (
        F.when(count_of_type("string") > 0, "string")
        .when(count_of_type("double") > 0, "double")
        .when(count_of_type("bigint") > 0, "bigint")
        .otherwise("int")
    )
    return (
        values_df.withColumn("kind", value_type)
        .groupBy("file_name", (F.col("place") + 1).alias("field_number"))
        .agg(
            count_of_type("null").alias("null_count"),
            count_of_type("int", "bigint").alias("whole_count"),
            count_of_type("double").alias("decimal_count"),
            count_of_type("string").alias("text_count"),
            inferred_type.alias("inferred_type"),
        )
    )


def _lookup_by_file_name(values_by_file: dict[str, object]) -> Column:
    """Build an expression that looks up each row's ``file_name`` in ``values_by_file``."""
    cases = (
        F.when(F.col("file_name") == name, value)
        for name, value in values_by_file.items()
    )
    return F.coalesce(*cases)
