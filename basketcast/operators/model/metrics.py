"""Row-level evaluation metrics that compare model scores with known outcomes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions import binomial
from basketcast.functions.arithmetic import clip, flush_to_zero, safe_divide, total
from basketcast.functions.losses import log_loss, squared_error
from basketcast.operators.features.names import CANDIDATE_KEYS, LABEL
from basketcast.operators.groups import with_running_sum
from basketcast.sources.tables import create_local_table
from basketcast.sources.workspace import materialize

_SIGNIFICANCE_SCHEMA = (
    "tp long, fp long, fn long, tn long, accuracy_lower double, accuracy_upper double, "
    "no_information_rate double, accuracy_p_value double, mcnemar_statistic double, "
    "mcnemar_p_value double"
)


def filter_known_outcomes(scored_df: DataFrame) -> DataFrame:
    """Return the rows where both the score and the label are non-null."""
    return scored_df.where(F.col("score").isNotNull() & F.col(LABEL).isNotNull())


def deduplicate_outcomes(scored_df: DataFrame) -> DataFrame:
    """Apply ``filter_known_outcomes`` and return the distinct (candidate keys, score, label) rows."""
    return (
        filter_known_outcomes(scored_df)
        .select(*CANDIDATE_KEYS, "score", LABEL)
        .distinct()
    )


def compute_confusion_matrix(
    predictions_df: DataFrame, positive_classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute confusion counts and metrics for binary ``predicted``, one row per positive class."""
    counts_df = predictions_df.agg(
        *(
            F.count_if((F.col("predicted") == pred) & (F.col(LABEL) == actual)).alias(
                f"n{pred}{actual}"
            )
            for pred in (0, 1)
            for actual in (0, 1)
        )
    )
    class_structs = [
        F.struct(
            F.lit(pos_label).alias("positive_class"),
            F.col(f"n{pos_label}{pos_label}").alias("tp"),
            F.col(f"n{pos_label}{1 - pos_label}").alias("fp"),
            F.col(f"n{1 - pos_label}{pos_label}").alias("fn"),
            F.col(f"n{1 - pos_label}{1 - pos_label}").alias("tn"),
        )
        for pos_label in positive_classes
    ]
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    return counts_df.select(F.inline(F.array(*class_structs))).withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "kappa": safe_divide(
                2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
            ),
            "sensitivity": safe_divide(tp, tp + fn),
            "specificity": safe_divide(tn, tn + fp),
            "positive_predictive_value": safe_divide(tp, tp + fp),
            "negative_predictive_value": safe_divide(tn, tn + fn),
        }
    )


def compute_accuracy_significance(
    confusion_df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute accuracy significance statistics for each row from ``compute_confusion_matrix``.

    ``accuracy_lower`` and ``accuracy_upper`` bound the exact (Clopper-Pearson) confidence interval.
    ``accuracy_p_value`` comes from a one-sided binomial test against ``no_information_rate``, the
    accuracy of always predicting the majority class. McNemar's test, with continuity correction,
    checks for an imbalance between false positives and false negatives. Metrics with a zero
    denominator are null, and negligible p-values are flushed to 0.
    """
    confusion_rows = confusion_df.select("tp", "fp", "fn", "tn").collect()
    rows = [
        (*counts, *_run_exact_tests(*counts, confidence)) for counts in confusion_rows
    ]
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return create_local_table(
        confusion_df.sparkSession, rows, _SIGNIFICANCE_SCHEMA
    ).select(
        n.alias("row_count"),
        (tp + tn).alias("correct"),
        "accuracy_lower",
        "accuracy_upper",
        "no_information_rate",
        flush_to_zero("accuracy_p_value").alias("accuracy_p_value"),
        "mcnemar_statistic",
        flush_to_zero("mcnemar_p_value").alias("mcnemar_p_value"),
        safe_divide(tp + fn, n).alias("prevalence"),
        safe_divide(tp, n).alias("detection_rate"),
        safe_divide(tp + fp, n).alias("detection_prevalence"),
        ((safe_divide(tp, tp + fn) + safe_divide(tn, tn + fp)) / 2).alias(
            "balanced_accuracy"
        ),
    )


def _run_exact_tests(
    tp: int, fp: int, fn: int, tn: int, confidence: float
) -> list[float | None]:
    correct, incorrect = tp + tn, fp + fn
    accuracy_stats = [None] * 4
    mcnemar_stats = [None] * 2
    if n := correct + incorrect:
        majority_rate = max(tp + fn, fp + tn) / n
        interval = binomial.clopper_pearson_interval(correct, n, confidence)
        accuracy_stats = [
            *interval,
            majority_rate,
            binomial.binomial_upper_tail(correct, n, majority_rate),
        ]
    if incorrect:
        statistic = max(abs(fp - fn) - 1, 0) ** 2 / incorrect
        mcnemar_stats = [statistic, math.erfc(math.sqrt(statistic / 2))]
    return accuracy_stats + mcnemar_stats


def compute_calibration_curve(outcomes_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean score and observed reorder rate per equal-width bin; they match if calibrated."""
    p = clip("score")
    score_bin = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return outcomes_df.groupBy(score_bin.alias("score_bin")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg(p).alias("mean_score"),
        F.avg(LABEL).alias("reorder_rate"),
    )


def compute_score_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Return a single row with log loss, mean squared error and exact ROC AUC.

    Rows are aggregated by distinct score. A running sum then gives the number of negatives ranked
    below each positive, which avoids pairwise comparisons.
    """
    counts_df = outcomes_df.groupBy(
        F.lit(0).alias("everything"), clip("score").alias("p")
    ).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        F.count_if(~F.col("score").between(0, 1)).alias("out_of_range"),
        F.sum(log_loss("score", LABEL)).alias("log_loss"),
        F.sum(squared_error("score", LABEL)).alias("squared_error"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_df = with_running_sum(
        materialize(counts_df, "score-tallies"),
        ["everything"],
        ["p"],
        negatives,
        "negatives_so_far",
    )
    row_count = total(positives + negatives)
    mann_whitney_u = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return counts_df.agg(
        row_count.alias("row_count"),
        total(positives).alias("positives"),
        total("out_of_range").alias("out_of_range"),
        safe_divide(F.sum("log_loss"), row_count).alias("logloss"),
        safe_divide(F.sum("squared_error"), row_count).alias("mse"),
        safe_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
