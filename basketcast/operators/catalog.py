"""Product catalog enrichment, category encoding and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.columns import cast_columns
from basketcast.operators.groups import with_row_number
from basketcast.sources.batched import UpsertTable
from basketcast.sources.deliveries import get_latest_records
from basketcast.sources.workspace import materialize


def enrich_catalog(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add aisle and department names, dropping products with an unknown aisle or department."""
    return products.join(aisles, "aisle_id").join(departments, "department_id")


def to_category_labels(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Convert a text column to rows of ``column_name``, ``row_id`` and ``label`` for encoding."""
    return df.select(
        F.lit(text_column).alias("column_name"),
        F.col(id_column).alias("row_id"),
        F.col(text_column).alias("label"),
    )


def encode_categories(labels: DataFrame, locale: str | None = None) -> DataFrame:
    """Add ``code``: the label's 1-based index among its column's labels, in code point order.

    If ``locale`` is set to a Spark collation such as ``en``, ``sv`` or ``UNICODE``, labels are
    sorted by that collation. Labels that compare equal under it, such as the composed and
    decomposed forms of an accented letter, still get distinct codes, in code point order.

    Null labels get a null code. The lookup table stays distributed regardless of cardinality.
    """
    join_keys = ["column_name", "label"]
    distinct_labels = (
        labels.select(*join_keys).where(F.col("label").isNotNull()).distinct()
    )
    sort_keys = [F.collate("label", locale), "label"] if locale else ["label"]
    codes = materialize(
        with_row_number(distinct_labels, ["column_name"], sort_keys, "code"), "levels"
    )
    encoded = labels.join(codes, join_keys, "left").select(*labels.columns, "code")
    return cast_columns(encoded, {"code": "int"})


def upsert_catalog(catalog: UpsertTable, changes: DataFrame) -> None:
    """Upsert the latest record for each product into the stored catalog.

    Only new or changed rows are written, so replaying a delivery is a no-op.
    """
    latest = get_latest_records(changes, "product_id")
    updates = materialize(
        latest.subtract(catalog.read(matching=latest)), "catalog-news"
    )
    if not updates.isEmpty():
        catalog.upsert(updates, catalog.next_batch_id())
