"""Lazily loaded input tables for a single shop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcast.functions.csv_text import quoted_name
from basketcast.sources.buckets import BucketedTable
from basketcast.sources.schemas import TABLE_SCHEMAS
from basketcast.sources.sizing import sized_session
from basketcast.sources.versions import new_version, resolve_read_path
from basketcast.sources.workspace import PARQUET_CODEC


class Tables:
    """Storage-independent access to the input tables by name.

    ``load`` maps a table name to its DataFrame, so ``Tables(spark.table)`` reads from a catalog
    and ``Tables(frames.get)`` from a dict. Each table is loaded on first access.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self.load = load

    @cached_property
    def aisles(self) -> DataFrame:
        """Aisle names, one row per ``aisle_id``."""
        return self.load("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        """Department names, one row per ``department_id``."""
        return self.load("departments")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog, one row per ``product_id``."""
        return self.load("products")

    @cached_property
    def order_headers(self) -> DataFrame:
        """Past (``prior``) and next (``train``, ``test``) orders, one row per ``order_id``."""
        return self.load("order_headers")

    @cached_property
    def prior_lines(self) -> DataFrame:
        """Line items of past orders."""
        return self.load("prior_lines")

    @cached_property
    def train_lines(self) -> DataFrame:
        """Line items of ``train`` orders, used to derive the labels."""
        return self.load("train_lines")

    @cached_property
    def external_scores(self) -> DataFrame:
        """Candidates scored by an external system, with labels where available."""
        return self.load("external_scores")

    @cached_property
    def csv_records(self) -> DataFrame:
        """Unparsed CSV records from a delivery, one row per source line."""
        return self.load("csv_records")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily load the ``<name>.parquet`` input tables from ``folder`` or its current version."""
    folder = resolve_read_path(spark, folder)
    session = session_for(spark, folder, "prior_lines")
    return Tables(lambda name: read_table(session, folder, name, TABLE_SCHEMAS[name]))


def session_for(spark: SparkSession, folder: str, name: str) -> SparkSession:
    """Return a ``sized_session`` for a job whose largest table is ``<folder>/<name>.parquet``."""
    return sized_session(spark, resolve_read_path(spark, f"{folder}/{name}.parquet"))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, whether plain, versioned by ``store_table`` or bucketed."""
    path = resolve_read_path(spark, f"{folder}/{name}.parquet")
    if BucketedTable.is_at(spark, path):
        return BucketedTable.load(spark, path).rows()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def store_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new version of ``<folder>/<name>.parquet`` and return the stored table."""
    with new_version(df.sparkSession, f"{folder}/{name}.parquet") as path:
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=PARQUET_CODEC
        )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted_name, df.columns))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
