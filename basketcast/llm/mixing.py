"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source's target is computed by capped water-filling: the budget is allocated by weight, sources
that would exceed the epoch limit are clamped, and the excess is redistributed among the rest until
no cap is exceeded. A source's documents are then repeated once per full epoch of its target, and a
seeded sample covers the remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.runtime import (
    ROW_KEY_TYPE,
    replicate_rows,
    row_key,
    get_shuffle_partitions,
    materialize,
)
from basketcast.operators.groups import with_row_number

MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKETS_PER_PARTITION = 8


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order, nulls last."""
    sources = documents.select("source").distinct().withColumn("all", F.lit(True))
    order = [F.col("source").asc_nulls_last()]
    ranked = with_row_number(materialize(sources, "sources"), ["all"], order, "place")
    weight_idx = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit(list(map(float, weight_cycle))), weight_idx).alias("weight"),
    )


def with_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by capped water-filling.

    The budget is ``budget_share`` times the total size. If it exceeds what the caps allow, every
    source with a positive weight gets its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    allocation, prev_clamped_count = F.lit(0.0), -1
    while True:
        exceeds_cap = allocation > cap
        total_size, clamped_count, clamped_size, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, cap).otherwise(0.0)),
            F.sum(F.when(~exceeds_cap, weight)),
        ).first()
        if clamped_count <= prev_clamped_count or not unclamped_weight:
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = (
            weight * (budget_share * total_size - clamped_size) / unclamped_weight
        )
        prev_clamped_count = clamped_count


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, source, text)`` row the mixture includes.

    Returns one row per input row: ``doc_id``, ``size`` in words, its source's ``source_size`` and
    ``target``, ``taken`` (sampled words), ``copies``, ``source`` and the row's ``key``. Documents
    are never split, and a source's sampled word count is within half a document of its target. The
    plan is deterministic for the same rows and seed on any cluster.

    ``weights`` has ``(source, weight)`` rows, which are summed per source. A null source is treated
    as a regular source. Missing, null or negative weights count as 0, and sources with no weight or
    no words are not sampled. Null text has zero words, and long text is not truncated. Duplicate
    rows are counted separately, and ties on id are broken by a hash of the text. Extra columns are
    ignored, and empty input returns an empty plan.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = materialize(
        documents.select(_source_row_key().alias("key"), word_count.alias("size")),
        "sizes",
    )

    # Buckets are ranges of the sampling hash, so their count affects parallelism but not ordering.
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(
        documents.sparkSession
    )
    bucketed = doc_sizes.withColumns(
        {
            "pool": _null_safe_source_key("key.source"),
            "draw": F.xxhash64("key", F.lit(seed)),
        }
    ).withColumn("bucket", F.shiftright(F.shiftright("draw", 32) * num_buckets, 32))
    bucket_totals = materialize(
        bucketed.groupBy("pool", "bucket").agg(F.sum("size").alias("words")), "buckets"
    )

    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    source_weights = weights.groupBy(_null_safe_source_key("source").alias("pool")).agg(
        F.sum(weight).alias("weight")
    )
    sources = (
        bucket_totals.groupBy("pool")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "pool", "left")
        .withColumn("weight", weight)
    )
    targets = with_source_targets(
        materialize(sources, "weights"), budget_share, max_epochs
    )
    offsets = bucket_totals.withColumn(
        "earlier", _exclusive_running_sum("words", ["pool"], "bucket")
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    midpoint = (
        F.col("earlier")
        + _exclusive_running_sum("size", ["pool", "bucket"], "draw")
        + F.col("size") / 2
    )
    return (
        bucketed.join(offsets.join(targets, "pool"), ["pool", "bucket"])
        .withColumn("copies", full_epochs + (midpoint < remaining_words).cast("long"))
        .select(
            F.col("key.row.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "key.source",
            "key",
        )
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, as many times as the plan specifies.

    Rows with the same id, source and text are duplicates, and one is chosen deterministically to
    represent them all.
    """
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    return replicate_rows(documents, _source_row_key(), copy_counts)


def _source_row_key() -> Column:
    return F.struct("source", row_key()).cast(
        f"struct<source: string, row: {ROW_KEY_TYPE}>"
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source"))


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
