"""Approximate distinct buyer counts using compact, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.features.categories import CATEGORY_LEVELS, attach_categories

# A sketch has 2**bits registers. 13 bits give at most 8 kB and a standard error near 1.1%; each
# extra bit doubles the size and divides the error by 1.4. Low cardinalities are almost exact.
PRODUCT_SKETCH_BITS = 13
CATEGORY_SKETCH_BITS = 15


def approx_product_reach(
    history: DataFrame, bits: int = PRODUCT_SKETCH_BITS
) -> DataFrame:
    """Compute each product's exact line count and approximate distinct user and order counts."""
    return history.groupBy("product_id").agg(
        F.count("*").alias("prod_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", bits)).alias(
            "approx_orders"
        ),
    )


def build_buyer_sketches(
    history: DataFrame, catalog: DataFrame, bits: int = CATEGORY_SKETCH_BITS
) -> DataFrame:
    """Aggregate a line count and a ``buyers`` sketch for each combination of aisle and department."""
    return (
        attach_categories(history, catalog)
        .groupBy(*(level.key for level in CATEGORY_LEVELS))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("user_id", bits).alias("buyers"),
        )
    )


def approx_category_reach(sketches: DataFrame) -> DataFrame:
    """Roll up line counts and approximate distinct buyers per aisle, per department and overall.

    ``sketches`` may be a union of ``build_buyer_sketches`` outputs from several periods; each
    buyer is still counted once.
    """
    id_columns = [F.col(level.key).alias(level.name) for level in CATEGORY_LEVELS]
    unpivoted = sketches.unpivot(
        ["line_count", "buyers"],
        [*id_columns, F.lit(None).cast("long").alias("all")],
        "category_level",
        "category_id",
    )
    return unpivoted.groupBy("category_level", "category_id").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_users"),
    )
