"""Ingestion jobs that parse incoming files, upsert catalog changes and validate inputs."""

from __future__ import annotations

from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import catalog, quality
from basketcast.operators.columns import union_all
from basketcast.session import map_concurrently
from basketcast.sources import csv_files, deliveries
from basketcast.sources.batched import UpsertTable
from basketcast.sources.csv_dialects import scan_csv_with_inferred_dialect
from basketcast.sources.delimited import DelimitedText
from basketcast.sources.filesystem import find
from basketcast.sources.schemas import PRODUCTS
from basketcast.sources.tables import open_tables, create_local_table, store_table
from basketcast.sources.workspace import output_folder

_DETECTED_FIELDS_SCHEMA = (
    "table_name string, field_number int, separator string, has_header boolean, "
    "column_name string, inferred_type string"
)
_PROFILE_SCHEMA = (
    "row_count long, null_count long, distinct_count long, text_length long"
)


def load_csv_inputs(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six CSV inputs into typed tables for downstream jobs, and profile their columns."""
    tables = csv_files.import_csv_inputs(
        spark, csv_dir, output_folder(spark, output_dir, "tables")
    )
    return quality.profile_columns(
        {name: tables.load(name) for name in csv_files.INPUT_FILES}
    )


def load_undeclared_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delimited file in a directory into a table, inferring its dialect and schema.

    Return one row per field with the detected separator, header flag, name, type and column
    profile. Each table is named after its file, without the extension. Empty files are skipped.
    """
    output_path = output_folder(spark, output_dir, "tables")
    files = find(spark, csv_dir, "[!._]*")
    paths_by_table = {PurePath(file).stem: f"{csv_dir}/{file}" for file in files}
    if len(paths_by_table) < len(files):
        raise ValueError(f"Files in {csv_dir} differ only in their extension")

    def load_and_profile(name: str) -> DataFrame | None:
        if (
            parsed_csv := scan_csv_with_inferred_dialect(spark, paths_by_table[name])
        ) is None:
            return None
        fields = [
            (name, field_number, parsed_csv.separator, parsed_csv.has_header, *column)
            for field_number, column in enumerate(parsed_csv.rows.dtypes, 1)
        ]
        profile = quality.profile_columns(
            {name: store_table(parsed_csv.rows, output_path, name)}
        )
        return create_local_table(spark, fields, _DETECTED_FIELDS_SCHEMA).join(
            profile, ["table_name", "column_name"]
        )

    reports = [
        report
        for report in map_concurrently(spark, load_and_profile, paths_by_table)
        if report is not None
    ]
    return union_all(
        [
            create_local_table(
                spark, [], f"{_DETECTED_FIELDS_SCHEMA}, {_PROFILE_SCHEMA}"
            ),
            *reports,
        ]
    )


def index_csv_records(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return each CSV record's fields as strings, with its file, record number and position.

    Files must have a header. They are read in parallel splits even if quoted fields contain line
    breaks. Use ``byte_offset`` to seek to a record, or ``first_line`` to find it in an editor.
    """
    reader = DelimitedText(spark, csv_path, locate=True)
    return reader.located_fields(reader.header())


def scan_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming order headers into a typed table, quarantining malformed records."""
    return _ingest(spark, data_dir, output_dir, deliveries.ORDERS).ledger()


def scan_lines_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming order lines into a typed table, quarantining malformed records."""
    return _ingest(spark, data_dir, output_dir, deliveries.ORDER_LINES).ledger()


def scan_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming catalog changes into a typed table, quarantining malformed records."""
    return _ingest(spark, data_dir, output_dir, deliveries.CATALOG_CHANGES).ledger()


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV field's type from all its values, with per-type counts to explain widening."""
    return deliveries.infer_types(open_tables(spark, data_dir).csv_records)


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid incoming changes into the catalog table and report each row's change type."""
    output_path = output_folder(spark, output_dir, "catalog")
    catalog_table = UpsertTable(
        spark, f"{output_path}/catalog", PRODUCTS, ["product_id"]
    )
    catalog_table.upsert(open_tables(spark, data_dir).products, batch_id=0)
    changes = _ingest(spark, data_dir, output_path, deliveries.CATALOG_CHANGES).accepted
    catalog.upsert_catalog(catalog_table, changes)
    return catalog_table.read_changes(since=1)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the input data quality rules that the feature jobs rely on."""
    return quality.validate_inputs(open_tables(spark, data_dir))


def quarantine_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order lines into valid and quarantined rows, recording each rejection reason.

    Write the three partitions of ``lines.parquet`` in a single pass: ``destination=prior``,
    ``destination=train`` and ``destination=quarantine``. Each can be read as a standalone table.
    """
    lines = quality.classify_lines(open_tables(spark, data_dir))
    destination = F.when(F.col("status") == quality.OK, F.col("line_set")).otherwise(
        "quarantine"
    )
    routed_lines = lines.withColumn("destination", destination)
    output_path = output_folder(spark, output_dir, "lines")
    return store_table(routed_lines, output_path, "lines", "destination").drop(
        "destination"
    )


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each product's aisle and department ids with their names."""
    tables = open_tables(spark, data_dir)
    enriched_products = catalog.enrich_catalog(
        tables.products, tables.aisles, tables.departments
    )
    return enriched_products.select("product_id", "product_name", "aisle", "department")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the four string input columns in sorted order, starting at 1."""
    return catalog.encode_categories(_load_category_labels(spark, data_dir))


def encode_categories_by_locale(
    spark: SparkSession, data_dir: str, locale: str = "en"
) -> DataFrame:
    """Label-encode the four string input columns in the locale's collation order."""
    return catalog.encode_categories(_load_category_labels(spark, data_dir), locale)


def _load_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    labels = [
        catalog.to_category_labels(tables.aisles, "aisle_id", "aisle"),
        catalog.to_category_labels(tables.departments, "department_id", "department"),
        catalog.to_category_labels(tables.order_headers, "order_id", "eval_set"),
        catalog.to_category_labels(tables.products, "product_id", "product_name"),
    ]
    return union_all(labels)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layout: deliveries.Layout,
) -> deliveries.IngestionResult:
    output_path = output_folder(spark, output_dir, layout.table)
    return deliveries.ingest_records(
        open_tables(spark, data_dir).csv_records, layout, output_path
    )
