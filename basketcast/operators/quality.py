"""Data quality checks on the input tables, and classification of order lines as valid or invalid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import total
from basketcast.functions.csv_text import quoted_name
from basketcast.operators.columns import union_all
from basketcast.operators.groups import with_row_number
from basketcast.operators.history import PRIOR, TEST, TRAIN, is_prior
from basketcast.sources.tables import Tables

OK = "ok"

_LINE_KEYS = ["line_set", "order_id", "product_id"]


def validate_inputs(tables: Tables) -> DataFrame:
    """Count the ``violations`` of each assumption that the feature jobs make, by ``rule_name``."""
    return union_all(
        [
            _validate_lines(tables),
            _validate_headers(tables.order_headers),
            _validate_catalog(tables),
        ]
    )


def classify_lines(tables: Tables) -> DataFrame:
    """Tag every prior and train line with its ``line_set`` and ``status`` (``ok`` or a failure reason).

    When an order has duplicate lines for a product, all but the earliest in the cart are flagged.
    """
    lines = _union_order_lines(tables)
    dedup_order = [F.col("add_to_cart_order").asc_nulls_last(), "reordered"]
    joined = (
        with_row_number(lines, _LINE_KEYS, dedup_order, "copy_number")
        .join(tables.order_headers.select("order_id", "eval_set"), "order_id", "left")
        .transform(_with_match_flag, tables.products, "product_id", "in_catalog")
    )
    status = (
        F.when(F.col("eval_set").isNull(), "no_header")
        .when(F.col("eval_set") != F.col("line_set"), "wrong_set")
        .when(F.col("in_catalog").isNull(), "unknown_product")
        .when(F.col("copy_number") > 1, "repeat")
        .otherwise(OK)
    )
    return joined.select(*lines.columns, status.alias("status"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus the total length of string columns."""
    return union_all(_profile_table(name, rows) for name, rows in tables.items())


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    def profile_column(name: str, dtype: str) -> Column:
        column = quoted_name(name)
        text_length = (
            total(F.length(column)) if dtype == "string" else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
            text_length.alias("text_length"),
        )

    profiles = F.array(*(profile_column(name, dtype) for name, dtype in rows.dtypes))
    return rows.agg(profiles.alias("columns")).select(F.inline("columns"))


def _union_order_lines(tables: Tables) -> DataFrame:
    prior = tables.prior_lines.select(F.lit(PRIOR).alias("line_set"), "*")
    return prior.unionByName(
        tables.train_lines.select(F.lit(TRAIN).alias("line_set"), "*")
    )


def _with_match_flag(
    rows: DataFrame, dimension: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a flag that is true if the join key exists in the dimension table, and null otherwise."""
    return rows.join(dimension.select(key, F.lit(True).alias(name)), key, "left")


def _count_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    counts = rows.agg(*(count.alias(name) for name, count in rules.items()))
    return counts.unpivot([], list(rules), "rule_name", "violations")


def _validate_lines(tables: Tables) -> DataFrame:
    """Count order line violations, aggregating per order before the header join to avoid skew."""
    occurrences = F.col("count")
    line_count = F.col("prior_lines") + F.col("train_lines")
    orders = (
        _union_order_lines(tables)
        .groupBy(*_LINE_KEYS)
        .count()
        .transform(_with_match_flag, tables.products, "product_id", "in_catalog")
        .groupBy("order_id")
        .agg(
            total(F.when(F.col("line_set") == PRIOR, occurrences)).alias("prior_lines"),
            total(F.when(F.col("line_set") == TRAIN, occurrences)).alias("train_lines"),
            F.count_if((F.col("line_set") == PRIOR) & (occurrences > 1)).alias(
                "prior_repeats"
            ),
            F.count_if((F.col("line_set") == TRAIN) & (occurrences > 1)).alias(
                "train_repeats"
            ),
            total(F.when(F.col("in_catalog").isNull(), occurrences)).alias(
                "unknown_lines"
            ),
        )
        .join(tables.order_headers.select("order_id", "eval_set"), "order_id", "full")
    )
    return _count_violations(
        orders,
        repeated_prior_product=total("prior_repeats"),
        repeated_train_product=total("train_repeats"),
        orphan_line=total(F.when(F.col("eval_set").isNull(), line_count)),
        misfiled_line=total(F.when(~is_prior(), F.col("prior_lines")))
        + total(F.when(F.col("eval_set") != TRAIN, F.col("train_lines"))),
        unknown_product=total("unknown_lines"),
        empty_order=F.count_if(is_prior() & (F.coalesce("prior_lines", F.lit(0)) == 0)),
    )


def _validate_headers(headers: DataFrame) -> DataFrame:
    order_number = F.col("order_number")
    count = F.count("*")
    is_dense = (
        (F.min(order_number) == 1)
        & (F.max(order_number) == count)
        & (F.count_distinct(order_number) == count)
    )
    users = headers.groupBy("user_id").agg(
        is_dense.alias("is_dense"),
        F.count_if(~is_prior()).alias("targets"),
        F.count_if(~F.col("eval_set").isin(PRIOR, TRAIN, TEST)).alias("misspelt"),
        F.count_if((order_number > 1) & F.col("days_since_prior_order").isNull()).alias(
            "gapless"
        ),
    )
    return _count_violations(
        users,
        bad_eval_set=total("misspelt"),
        target_count=F.count_if(F.col("targets") != 1),
        order_numbering=F.count_if(~F.col("is_dense")),
        missing_gap=total("gapless"),
    )


def _validate_catalog(tables: Tables) -> DataFrame:
    products = _with_match_flag(tables.products, tables.aisles, "aisle_id", "has_aisle")
    products = _with_match_flag(
        products, tables.departments, "department_id", "has_department"
    )
    return _count_violations(
        products,
        unknown_aisle=F.count_if(F.col("has_aisle").isNull()),
        unknown_department=F.count_if(F.col("has_department").isNull()),
    )
