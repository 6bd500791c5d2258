"""Jobs that turn reorder scores into baskets and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.baskets import demand, frequency, ranking, selection
from basketcast.operators.features.names import CANDIDATE_KEYS
from basketcast.sources import csv_files
from basketcast.sources.csv_records import locate_records
from basketcast.sources.tables import open_tables
from basketcast.sources.workspace import materialize, output_folder

# Maximum allowed gap in expected F1 between an approximate basket and the optimal one.
APPROX_MAX_REGRET = 0.005


def optimal_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the basket that maximizes expected F1 for each scored order, and write them as CSV."""
    baskets = selection.optimal_baskets(_load_scores(spark, data_dir))
    return csv_files.write_baskets(baskets, output_folder(spark, output_dir, "baskets"))


def publish_submission_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the optimal baskets to a single ``submit.csv``, then read back and return its lines."""
    baskets = materialize(
        selection.optimal_baskets(_load_scores(spark, data_dir)), "baskets"
    )
    path = csv_files.write_submission(
        baskets, output_folder(spark, output_dir, "submission")
    )
    return locate_records(spark, path).select(
        F.col("first_line").alias("line_number"),
        "byte_offset",
        F.col("record").alias("line_text"),
    )


def approx_optimal_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select baskets within 0.005 of the optimal expected F1, with a quarter of the computation."""
    decisions = selection.choose_baskets(
        _load_scores(spark, data_dir), max_regret=APPROX_MAX_REGRET
    )
    baskets = selection.describe_baskets(decisions)
    return baskets.select("order_id", "candidates", "k", "with_none", "products")


def describe_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each optimal basket as a string, with its size ``k`` and ``with_none`` flag."""
    decisions = selection.choose_baskets(_load_scores(spark, data_dir))
    return selection.describe_baskets(decisions).select(
        "order_id", "k", "with_none", "products"
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each order's candidates by score, as a complete buy-it-again list."""
    return ranking.rank_candidates(_load_scores(spark, data_dir))


def expected_f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's expected F1 at every basket size, with and without None."""
    return selection.expected_f1_curve(_load_scores(spark, data_dir))


def best_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's optimal basket size, whether to include None, and the expected F1."""
    baskets = selection.describe_baskets(
        selection.choose_baskets(_load_scores(spark, data_dir))
    )
    return baskets.select("order_id", "candidates", "k", "with_none", "expected_f1")


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in each optimal basket with their catalog names, for prefilling a cart."""
    tables = open_tables(spark, data_dir)
    items = selection.basket_items(tables.external_scores)
    return items.join(tables.products, "product_id", "left").select(
        *items.columns, "product_name"
    )


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 1 for each candidate whose score is above the default threshold, and 0 otherwise."""
    scored = _load_scores(spark, data_dir).where(F.col("score").isNotNull())
    return selection.threshold_scores(
        scored.select(*CANDIDATE_KEYS, "score").distinct()
    )


def threshold_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baskets using the default score threshold instead of expected F1."""
    return selection.threshold_baskets(_load_scores(spark, data_dir))


def none_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's probability of having no reorders, and its expected reorder count."""
    return demand.compute_none_probability(_load_scores(spark, data_dir))


def reorder_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full probability distribution of each order's reorder count."""
    return demand.compute_reorder_count_distribution(_load_scores(spark, data_dir))


def expected_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and optimal baskets per product to forecast demand over all upcoming orders."""
    return demand.estimate_product_demand(_load_scores(spark, data_dir))


def frequency_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict baskets without a model, using purchase frequency as the reorder probability."""
    tables = open_tables(spark, data_dir)
    scored = frequency.compute_frequency_scores(
        tables.order_headers, tables.prior_lines
    )
    return selection.optimal_baskets(
        materialize(scored.select(*CANDIDATE_KEYS, "score"), "scores")
    )


def export_frequency_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the frequency baskets as a fallback CSV in the same format as the model's output."""
    folder = output_folder(spark, output_dir, "baskets")
    return csv_files.write_baskets(frequency_baskets(spark, data_dir), folder)


def baskets_with_supplied_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select frequency baskets, estimating the no-reorder probability from each user's history."""
    tables = open_tables(spark, data_dir)
    scored = frequency.compute_frequency_scores(
        tables.order_headers, tables.prior_lines, with_none=True
    )
    scores = materialize(scored.select(*CANDIDATE_KEYS, "score", "p_none"), "scores")
    baskets = selection.describe_baskets(selection.choose_baskets(scores))
    return baskets.select("order_id", "p_none", "products")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).external_scores
