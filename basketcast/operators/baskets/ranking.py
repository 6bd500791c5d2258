"""Clean and rank scored candidates.

This package operates on rows of ``order_id``, ``product_id`` and ``score``. Rows with a null score
are dropped, duplicates are removed, and ``p`` is the score clipped to [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import clip
from basketcast.operators.columns import cast_columns
from basketcast.operators.groups import split_oversized, with_row_number
from basketcast.sources.workspace import materialize

# Session config: approximate maximum number of candidates collected into one array.
MAX_LIST_LENGTH_SETTING = "spark.basketcast.maxListLength"
DEFAULT_MAX_LIST_LENGTH = 10_000


class RankedLists(NamedTuple):
    """Each order's candidates as ``items`` arrays, sorted by descending probability.

    ``whole`` has one row per order. Oversized orders are in ``pieces`` instead (``None`` if there
    are none), with one row per chunk. ``skipped`` is the chunk offset: the number of candidates
    ranked above the row's items.
    """

    whole: DataFrame
    pieces: DataFrame | None

    def all(self) -> DataFrame:
        """Return the union of the unchunked and chunked rows."""
        return (
            self.whole if self.pieces is None else self.whole.unionByName(self.pieces)
        )

    def by_order(self, selected_ids: Column, *order_columns: Column | str) -> DataFrame:
        """Return one row per order with ``order_columns``, a ``candidates`` count and ``ids``.

        ``selected_ids`` extracts an array of ids from one row's items. ``order_columns`` must be
        constant within an order.
        """
        size = F.size("items").cast("long")
        ids = selected_ids.alias("ids")
        orders = self.whole.select(
            "order_id", *order_columns, size.alias("candidates"), ids
        )
        if self.pieces is None:
            return orders
        sorted_chunks = F.sort_array(F.collect_list(F.struct("skipped", ids)))
        return orders.unionByName(
            self.pieces.groupBy("order_id", *order_columns).agg(
                F.sum(size).alias("candidates"),
                F.flatten(sorted_chunks["ids"]).alias("ids"),
            )
        )


def _select_valid_candidates(
    scored: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    valid = scored.where(F.col("score").isNotNull())
    return valid.select(
        "order_id", "product_id", clip("score").alias("p"), *extra_columns
    )


def _with_rank(candidates: DataFrame) -> DataFrame:
    sort_keys = [F.col("p").desc(), "product_id"]
    ranked = with_row_number(candidates, ["order_id"], sort_keys, "score_rank")
    return cast_columns(ranked, {"score_rank": "int"})


def clean_candidates(scored: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated candidates with their probability ``p`` and ``extra_columns``."""
    return _select_valid_candidates(scored, extra_columns).distinct()


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Assign ``score_rank`` within each order, by descending ``p`` and then by product id."""
    return _with_rank(clean_candidates(scored))


def build_ranked_lists(
    scored: DataFrame, extra_columns: Sequence[str] = ()
) -> RankedLists:
    """Collect candidates into ranked arrays of bounded length.

    Items have the fields ``product_id``, ``p`` and those in ``extra_columns``. For orders within
    the size limit, deduplication, grouping and ranking share a single shuffle.
    """
    conf = scored.sparkSession.conf
    max_length = int(conf.get(MAX_LIST_LENGTH_SETTING, str(DEFAULT_MAX_LIST_LENGTH)))
    regular, oversized = split_oversized(
        _select_valid_candidates(scored, extra_columns), ["order_id"], max_length
    )
    item = F.struct((-F.col("p")).alias("sort_key"), "product_id", "p", *extra_columns)
    items = F.sort_array(F.collect_list(item)).alias("items")

    unchunked = (
        regular.repartition("order_id").distinct().groupBy("order_id").agg(items)
    )
    unchunked = unchunked.select("order_id", F.lit(0).alias("skipped"), "items")
    if oversized is None:
        return RankedLists(unchunked, None)
    rank_index = F.col("score_rank") - 1
    chunk_offset = (rank_index - rank_index % max_length).alias("skipped")
    chunks = (
        _with_rank(oversized.distinct()).groupBy("order_id", chunk_offset).agg(items)
    )
    return RankedLists(unchunked, materialize(chunks, "list-pieces"))
