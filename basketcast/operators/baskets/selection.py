"""Select the basket that maximizes expected F1 for each order.

The optimal basket is always the top ``k`` candidates for some ``k``, with or without the item
None (Ye, Chai, Lee and Chieu, "Optimizing F-measures: a tale of two approaches", 2012).

If the scored rows have a ``p_none`` column, constant within an order, it is used as the probability
of no reorder at all. Where it is absent or null, that probability is derived from the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions import probability
from basketcast.functions.arithmetic import flush_to_zero
from basketcast.functions.baskets import format_basket
from basketcast.functions.probability import FULL_PRECISION, TIE_TOLERANCE
from basketcast.operators.baskets.ranking import RankedLists, build_ranked_lists
from basketcast.sources.workspace import materialize

# Score above which the fixed-threshold rule predicts a reorder.
DEFAULT_CUTOFF = 0.19

_CHUNK_KEYS = ["order_id", "skipped"]


def expected_f1_curve(scored: DataFrame) -> DataFrame:
    """Compute the expected F1 for each order, basket size ``k`` and ``with_none`` value."""
    unchunked, chunks = _build_lists_with_p_none(scored, ())
    points = _explode_curve(
        unchunked, probability.f1_curve(F.col("items.p"), F.col("p_none"))
    )
    if chunks is not None:
        points = points.unionByName(_compute_chunked_curve(chunks, FULL_PRECISION))
    return points.withColumn("expected_f1", flush_to_zero("expected_f1"))


def select_best_curve_point(curve: DataFrame) -> DataFrame:
    """Select each order's maximum from an ``expected_f1_curve``, which should be materialized.

    Ties within ``TIE_TOLERANCE`` are broken by smallest basket, then by preferring one with None.
    """
    max_f1 = curve.groupBy("order_id").agg(F.max("expected_f1").alias("peak"))
    basket = F.struct("k", "with_none", "expected_f1")
    return (
        curve.join(materialize(max_f1, "peaks"), "order_id")
        .where(F.col("expected_f1") >= F.col("peak") - TIE_TOLERANCE)
        .groupBy("order_id")
        .agg(F.min_by(basket, F.struct("k", ~F.col("with_none"))).alias("best"))
        .select("order_id", "best.*")
    )


def choose_baskets(
    scored: DataFrame, extra_columns: Sequence[str] = (), max_regret: float = 0.0
) -> RankedLists:
    """Return ranked lists with each order's decision: ``k``, ``with_none`` and ``expected_f1``.

    Pass the result to ``describe_baskets`` or ``mark_candidates``. A positive ``max_regret``
    reduces computation by accepting baskets whose expected F1 is at most that far below the
    optimum: each value is computed to within ``max_regret / 2``.
    """
    precision = max(FULL_PRECISION, max_regret / 2)
    unchunked, chunks = _build_lists_with_p_none(scored, extra_columns)
    best = probability.best_basket(F.col("items.p"), F.col("p_none"), precision)
    baskets = unchunked.withColumn("best", best).select(*unchunked.columns, "best.*")
    if chunks is None:
        return RankedLists(baskets, None)
    curve = materialize(_compute_chunked_curve(chunks, precision), "long-curves")
    decisions = materialize(select_best_curve_point(curve), "decisions")
    return RankedLists(baskets, chunks.join(decisions, "order_id"))


def describe_baskets(baskets: RankedLists) -> DataFrame:
    """Return one row per order: its decision, ``products`` string and any supplied ``p_none``."""
    order_columns = ["k", "with_none", "expected_f1", "p_none"]
    slice_length = F.greatest(F.col("k") - F.col("skipped"), F.lit(0))
    products = format_basket(F.col("ids"), F.col("with_none")).alias("products")
    orders = baskets.by_order(
        F.slice("items.product_id", 1, slice_length), *order_columns
    )
    return orders.select("order_id", "candidates", *order_columns, products)


def mark_candidates(baskets: RankedLists) -> DataFrame:
    """Explode to one row per candidate, with ``score_rank``, ``is_chosen`` and ``with_none``."""
    exploded = baskets.all().select(
        "*", F.posexplode_outer("items").alias("place", "item")
    )
    rank = F.col("skipped") + F.col("place") + 1
    return exploded.select(
        "order_id",
        "item.*",
        rank.alias("score_rank"),
        # Keep this non-nullable, or filtering on it would make Spark recompute every order's
        # basket for the null check.
        F.coalesce(rank <= F.col("k"), F.lit(False)).alias("is_chosen"),
        "with_none",
    ).drop("sort_key")


def optimal_baskets(scored: DataFrame) -> DataFrame:
    """Return each order's optimal basket as ``order_id`` and ``products``."""
    return describe_baskets(choose_baskets(scored)).select("order_id", "products")


def basket_items(scored: DataFrame) -> DataFrame:
    """Return one row per product in each optimal basket, excluding the None item."""
    chosen = mark_candidates(choose_baskets(scored)).where("is_chosen")
    return chosen.select("order_id", "product_id", "score_rank", "p")


def threshold_scores(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``predicted``: 1 if ``score > cutoff``, otherwise 0, or null if the score is null."""
    return scored.withColumn("predicted", (F.col("score") > cutoff).cast("int"))


def threshold_baskets(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Build baskets of the ``k`` candidates strictly above ``cutoff``; empty ones become None."""
    selected_ids = F.filter("items", lambda item: item["p"] > cutoff)["product_id"]
    orders = build_ranked_lists(scored).by_order(selected_ids)
    size = F.size("ids")
    return orders.select(
        "order_id",
        size.alias("k"),
        format_basket(F.col("ids"), size == 0).alias("products"),
    )


def _build_lists_with_p_none(
    scored: DataFrame, extra_columns: Sequence[str]
) -> RankedLists:
    """Build ranked lists with each order's ``p_none``, which is null if not supplied."""
    has_p_none = "p_none" in scored.columns
    unchunked, chunks = build_ranked_lists(
        scored, [*extra_columns, "p_none"] if has_p_none else extra_columns
    )
    p_none = (F.col("items")[0]["p_none"] if has_p_none else F.lit(None)).cast("double")
    return RankedLists(
        unchunked.withColumn("p_none", p_none),
        None if chunks is None else chunks.withColumn("p_none", p_none),
    )


def _explode_curve(ranked_lists: DataFrame, curve: Column) -> DataFrame:
    """Explode each row's array of expected F1 values, two per basket size, into rows."""
    points = ranked_lists.select(
        *_CHUNK_KEYS, F.posexplode_outer(curve).alias("place", "expected_f1")
    )
    start_k = F.when(F.col("skipped") == 0, 0).otherwise(F.col("skipped") + 1)
    return points.select(
        "order_id",
        (start_k + F.floor(F.col("place") / 2)).cast("int").alias("k"),
        (F.col("place") % 2 == 0).alias("with_none"),
        "expected_f1",
    )


def _compute_chunked_curve(chunks: DataFrame, precision: float) -> DataFrame:
    curve = probability.chunk_f1_curve(
        F.col("items.p"),
        F.coalesce("p_none", "none_bought"),
        F.col("skipped"),
        F.col("nodes.product"),
        F.col("nodes.carried"),
        precision,
    )
    return _explode_curve(
        chunks.join(_summarize_other_chunks(chunks, precision), _CHUNK_KEYS), curve
    )


def _summarize_other_chunks(chunks: DataFrame, precision: float) -> DataFrame:
    """Compute the cross-chunk aggregates needed to evaluate each chunk's curve.

    Window partitions hold only a few values per chunk.
    """
    factors = probability.chunk_factors(F.col("items.p"), precision).alias("factors")
    by_node = (
        chunks.select(*_CHUNK_KEYS, factors)
        .select(*_CHUNK_KEYS, "factors.*")
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip("product", "running")).alias("node", "at"),
        )
    )
    node_window = Window.partitionBy("order_id", "node").orderBy("skipped")
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = node_window.rowsBetween(Window.unboundedPreceding, -1)
    combined = by_node.select(
        *_CHUNK_KEYS,
        "node",
        F.product("none_bought").over(full_window).alias("none_bought"),
        F.product("at.product").over(full_window).alias("product"),
        F.coalesce(F.sum("at.running").over(preceding_window), F.lit(0.0)).alias(
            "carried"
        ),
    )
    return combined.groupBy(*_CHUNK_KEYS).agg(
        F.max("none_bought").alias("none_bought"),
        F.sort_array(F.collect_list(F.struct("node", "product", "carried"))).alias(
            "nodes"
        ),
    )
