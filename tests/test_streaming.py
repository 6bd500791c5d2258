"""Streaming results match batch results regardless of micro-batch boundaries or failure points."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketcast.operators.baskets.selection import optimal_baskets
from basketcast.operators.model.boosting import BoostingSettings
from basketcast.plans import baskets, features, history
from basketcast.plans.serving import Predictor
from basketcast.sources import batched, versions
from basketcast.sources.tables import open_tables
from basketcast.streaming.baskets import BasketPredictionStream, OptimalBasketStream
from basketcast.streaming.history import OrderHistoryStream
from basketcast.streaming.job import read_stream
from basketcast.streaming.statistics import (
    ProductStatsStream,
    UserOrderStatsStream,
    UserProductStatsStream,
)
from tests.support import assert_same_table, collect_sorted_rows, write_rows

BATCHES = 3
MAX_START_ATTEMPTS = 10


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Stream rows in random order, injecting failures before and after each commit of batch 1."""
    write_marker = versions.write_text
    injected_failures = set()

    def fail_once(failure_point):
        if (
            failure_point.endswith("/batch-1")
            and failure_point not in injected_failures
        ):
            injected_failures.add(failure_point)
            raise OSError("made-up outage")

    def flaky_write_marker(session, path, text):
        batch_path = path.rsplit("/", 2)[0]
        fail_once(f"before {batch_path}")
        write_marker(session, path, text)
        fail_once(f"after {batch_path}")

    monkeypatch.setattr(versions, "write_text", flaky_write_marker)
    # Make the failing batch also trigger compaction.
    monkeypatch.setattr(batched, "COMPACT_EVERY", 2)

    def run_stream(job_cls, data_dir, *static_inputs):
        for name in job_cls.sources:
            rows = open_tables(spark, data_dir).load(name).collect()
            random.Random(name).shuffle(rows)
            for batch_id in range(BATCHES):
                write_rows(
                    tmp_path / name / f"{batch_id}.parquet",
                    name,
                    rows[batch_id::BATCHES],
                )
        for _ in range(MAX_START_ATTEMPTS):
            job = job_cls(spark, f"{tmp_path}/job", *static_inputs)
            try:
                job.catch_up(
                    *(
                        read_stream(spark, f"{tmp_path}/{n}", n, 1)
                        for n in job_cls.sources
                    )
                )
            except StreamingQueryException as error:
                assert "made-up outage" in str(error)
            else:
                assert len(injected_failures) >= 2
                return job
        pytest.fail("The stream never got past its failures")

    return run_stream


def test_order_history_matches_batch(spark, replay, awkward_shop):
    job = replay(OrderHistoryStream, awkward_shop)
    assert_same_table(job.read(), history.order_history(spark, awkward_shop))
    tables = open_tables(spark, awkward_shop)
    unmatched_df = tables.prior_lines.join(
        tables.order_headers, "order_id", "left_anti"
    )
    assert_same_table(job.waiting_lines(), unmatched_df)


def test_product_stats_match_batch(spark, replay, awkward_shop):
    headers_df = open_tables(spark, awkward_shop).order_headers
    result_df = replay(ProductStatsStream, awkward_shop, headers_df).read()
    assert_same_table(
        result_df,
        features.product_features(spark, awkward_shop).select(result_df.columns),
    )


def test_user_product_stats_match_batch(spark, replay, awkward_shop):
    headers_df = open_tables(spark, awkward_shop).order_headers
    result_df = replay(UserProductStatsStream, awkward_shop, headers_df).read()
    assert_same_table(
        result_df, features.user_product_stats(spark, awkward_shop).drop("up_mean_gap")
    )


def test_user_order_stats_match_reference(spark, replay, awkward_shop):
    headers = open_tables(spark, awkward_shop).order_headers.collect()
    expected = []
    for user_id in sorted({header.user_id for header in headers}):
        user_orders = sorted(
            (header for header in headers if header.user_id == user_id),
            key=lambda header: (header.order_number, header.order_id),
        )
        prior = [header for header in user_orders if header.eval_set == "prior"]
        gaps = [
            h.days_since_prior_order
            for h in prior
            if h.days_since_prior_order is not None
        ]
        pending = [
            (h.order_id, h.eval_set, h.days_since_prior_order)
            for h in user_orders
            if h not in prior
        ]
        last_order_number = prior[-1].order_number if prior else None
        mean_gap = sum(gaps) / len(gaps) if gaps else None
        expected.append(
            (
                user_id,
                last_order_number,
                sum(gaps),
                mean_gap,
                *[(None,) * 3, *pending][-1],
            )
        )
    assert (
        collect_sorted_rows(replay(UserOrderStatsStream, awkward_shop).read())
        == expected
    )


def test_optimal_baskets_match_batch(spark, replay, awkward_shop):
    result_df = replay(OptimalBasketStream, awkward_shop).read()
    assert_same_table(result_df, baskets.optimal_baskets(spark, awkward_shop))


def test_predicted_baskets_match_batch(spark, replay, small_shop, tmp_path):
    folder = f"{tmp_path}/predictor"
    settings = BoostingSettings(rounds=3)
    Predictor.prepare(spark, open_tables(spark, small_shop), folder, settings)
    predictor = Predictor.load(spark, folder)
    expected_df = optimal_baskets(
        predictor.model.score(features.test_set(spark, small_shop))
    )
    assert_same_table(
        replay(BasketPredictionStream, small_shop, predictor).read(), expected_df
    )


@pytest.mark.parametrize(
    "kind",
    [
        OrderHistoryStream,
        UserProductStatsStream,
        ProductStatsStream,
        OptimalBasketStream,
    ],
)
def test_small_batch_avoids_full_state_scan(spark, tmp_path, kind):
    session = spark.newSession()
    # Disable vectored reads, which bypass the file system's bytesRead counter.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    session.range(1_000_000, numPartitions=2).selectExpr(
        *(
            "id AS order_id",
            "xxhash64(id) AS user_id",
            "'prior' AS eval_set",
            "1 AS order_number",
        ),
        *(
            "1 AS order_dow",
            "1 AS order_hour_of_day",
            "rand(0) AS days_since_prior_order",
        ),
    ).write.option("parquet.page.row.count.limit", 2000).parquet(f"{tmp_path}/headers")
    headers_df = session.read.parquet(f"{tmp_path}/headers")
    static_inputs = [headers_df] if kind.sources == ("prior_lines",) else []
    job = kind(session, f"{tmp_path}/job", *static_inputs)

    def process_batch(order_ids_df, new_headers_df, batch_id):
        batch_df = order_ids_df.selectExpr(
            *(
                "id AS order_id",
                f"id % 9 + {batch_id} AS product_id",
                "1 AS add_to_cart_order",
            ),
            *("0 AS reordered", "rand(0) AS score"),
        )
        if kind is OptimalBasketStream:
            large_order_exprs = {
                "order_id": "order_id div 200",
                "product_id": "xxhash64(score)",
            }
            batch_df = batch_df.withColumns(
                {name: F.expr(expr) for name, expr in large_order_exprs.items()}
            )
        source_dfs = (
            [new_headers_df, batch_df] if kind is OrderHistoryStream else [batch_df]
        )
        job.apply_batch(job.prepare(*source_dfs), batch_id)

    process_batch(session.range(1_000_000, numPartitions=2), headers_df, 0)
    bytes_before = storage_stats.get("file").getLong("bytesRead")
    process_batch(session.range(5, 1_000_000, 400_000), headers_df.limit(0), 1)
    bytes_read = storage_stats.get("file").getLong("bytesRead") - bytes_before
    data_files = tmp_path.glob("**/*.parquet" if static_inputs else "job/**/*.parquet")
    assert 0 < bytes_read < sum(path.stat().st_size for path in data_files) / 10


def test_running_stream_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "order_headers"
    write_rows(
        landing_dir / "0.parquet", "order_headers", [(1, 7, "prior", 1, 0, 9, None)]
    )
    job = UserOrderStatsStream(spark, f"{tmp_path}/job")
    query = job.start(
        read_stream(spark, str(landing_dir), "order_headers"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [(7, 1, 0.0, None, None, None, None)]
        write_rows(
            tmp_path / "1.parquet", "order_headers", [(2, 7, "test", 2, 0, 9, 4.0)]
        )
        (landing_dir / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [(7, 1, 0.0, None, 2, "test", 4.0)]
    finally:
        query.stop()
