"""Use predicate pushdown to look up a small batch of IDs in a large table.

Parquet stores min/max statistics for every page. When a table is sorted by ID, a filter on a few
IDs can therefore skip all other pages.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketcast.sources.workspace import PARQUET_CODEC

MAX_LISTED_IDS = 1_000
MAX_RANGES = 200

_PAGE_ROWS = 2_000
_BIN_BITS = 14
# Spark pushes longer IN lists down to Parquet in a form that prunes only by the list's min and max.
_IDS_PER_LIST = 10


def write_for_lookups(rows: DataFrame, path: str, column: str) -> None:
    """Write Parquet files with small pages, sorting each file by an ID column."""
    writer = rows.sortWithinPartitions(column).write.option(
        "compression", PARQUET_CODEC
    )
    writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


def build_id_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a pushdown filter that matches a superset of the IDs in ``batch_df``.

    Small ID sets use IN lists. Larger sets use multiple ranges, so a few late-arriving rows in a
    recent batch do not force a scan of every ID in between. Join afterwards for an exact match.
    """
    bins = _bin_ids(batch_df.select(F.col(column).cast("long").alias("id")))
    quoted_col = f"`{column}`"
    if not bins:
        return F.lit(False)
    if sum(id_bin.ids for id_bin in bins) > MAX_LISTED_IDS:
        predicates = [
            (low, f"{quoted_col} >= {low}L AND {quoted_col} <= {high}L")
            for low, high in _merge_bins_into_ranges(bins)
        ]
    else:
        ids = [id_bin.low for id_bin in bins]
        chunks = (ids[i : i + _IDS_PER_LIST] for i in range(0, len(ids), _IDS_PER_LIST))
        predicates = [
            (chunk[0], f"{quoted_col} IN ({', '.join(f'{value}L' for value in chunk)})")
            for chunk in chunks
        ]
    return F.expr(_build_binary_search_expr(quoted_col, predicates))


def _bin_ids(ids: DataFrame) -> list[Row]:
    """Return sorted equal-width bins, each with its ``low``, ``high`` and distinct count ``ids``.

    With at most ``MAX_LISTED_IDS`` IDs, each gets its own bin; otherwise the bin count is bounded.
    The bin width and the bins reuse the same shuffle of distinct IDs, so the input is read once.
    """
    distinct_df = ids.dropna().distinct()
    # The difference between two 64-bit IDs can overflow a long.
    span = F.max("id").cast("decimal(20,0)") - F.min("id") + 1
    excess_bits = F.greatest(F.ceil(F.log2(span)) - _BIN_BITS, F.lit(0))
    shift = F.when(F.count("*") > MAX_LISTED_IDS, excess_bits).otherwise(0).cast("int")
    bin_index = F.call_function(
        "shiftright", F.col("id"), distinct_df.agg(shift).scalar()
    )
    agg_exprs = (
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        F.count("*").alias("ids"),
    )
    return sorted(
        distinct_df.withColumn("cell", bin_index)
        .groupBy("cell")
        .agg(*agg_exprs)
        .collect()
    )


def _merge_bins_into_ranges(bins: list[Row]) -> list[tuple[int, int]]:
    """Merge bins into at most ``MAX_RANGES`` sorted ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].high - bins[i].low
    )
    split_indices = [
        i
        for i in indices_by_gap[: MAX_RANGES - 1]
        if bins[i].low > bins[i - 1].high + 1
    ]
    bounds = pairwise([0, *sorted(split_indices), len(bins)])
    return [(bins[start].low, bins[stop - 1].high) for start, stop in bounds]


def _build_binary_search_expr(column: str, predicates: list[tuple[int, str]]) -> str:
    """Nest sorted ``(min ID, predicate)`` pairs as a binary search to limit comparisons per row."""
    if len(predicates) == 1:
        return predicates[0][1]
    left = predicates[: len(predicates) // 2]
    right = predicates[len(predicates) // 2 :]
    pivot = right[0][0]
    return (
        f"({column} < {pivot}L AND {_build_binary_search_expr(column, left)} OR "
        f"{column} >= {pivot}L AND {_build_binary_search_expr(column, right)})"
    )
