"""Test that jobs minimize scans of large tables and handle null, duplicate and missing rows."""

import pytest

from basketcast.plans import features
from basketcast.sources import lookups
from basketcast.sources.schemas import ORDER_HEADERS, ORDER_LINES
from basketcast.sources.tables import Tables, create_local_table
from basketcast.streaming.history import OrderHistoryStream
from basketcast.streaming.statistics import ProductStatsStream
from tests.support import collect_sorted_rows


def with_read_counter(df):
    """Return an RDD-backed DataFrame that mimics a micro-batch and an accumulator of rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), rows_read


def make_order_headers(spark, *order_user_pairs):
    rows = [
        (order, user, "prior", 1, None, None, None) for order, user in order_user_pairs
    ]
    return create_local_table(spark, rows, ORDER_HEADERS)


def make_order_lines(spark, *order_product_pairs):
    rows = [(order, product, None, 1) for order, product in order_product_pairs]
    return create_local_table(spark, rows, ORDER_LINES)


@pytest.mark.parametrize("size", [5, 3000])
def test_pushdown_filter_scans_batch_once(spark, size):
    batch_df, rows_read = with_read_counter(spark.range(size, numPartitions=2))
    assert (
        spark.range(-5, 5000)
        .where(lookups.build_id_pushdown_filter(batch_df, "id"))
        .count()
        == size
    )
    assert rows_read.value == size


@pytest.mark.parametrize(
    ("ids", "passing"),
    [
        ([], []),
        ([None], []),
        ([3, None, 3, 3, 3, 2**63 - 1], [3, 2**63 - 1]),
        ([1, 3, 3, 9, None], [1, 3, 9]),
        ([1, 3, -(2**63), 2**63 - 1], [-(2**63), 1, 2, 3, 2**63 - 1]),
    ],
)
def test_pushdown_filter_handles_null_duplicate_and_extreme_ids(
    spark, monkeypatch, ids, passing
):
    monkeypatch.setattr(lookups, "MAX_LISTED_IDS", 2)
    stored_df = create_local_table(
        spark, zip([None, -(2**63), *range(10), 2**63 - 1]), "id long"
    )
    predicate = lookups.build_id_pushdown_filter(
        create_local_table(spark, zip(ids), "id long"), "id"
    )
    assert collect_sorted_rows(stored_df.where(predicate)) == list(zip(passing))


def test_product_count_lookup_uses_one_row_per_product(spark, tmp_path, monkeypatch):
    orders = [(order, order) for order in range(20)]
    job = ProductStatsStream(spark, str(tmp_path), make_order_headers(spark, *orders))
    original_read = job.counts.products.read
    lookup_sizes = []

    def spy_read(matching):
        lookup_sizes.append(matching.count())
        return original_read(matching)

    monkeypatch.setattr(job.counts.products, "read", spy_read)
    job.apply_batch(
        make_order_lines(spark, *((order, order % 2) for order in range(20))), 0
    )
    assert lookup_sizes == [2]


def test_product_counts_handle_null_duplicate_and_missing_rows(spark, tmp_path):
    headers_df = make_order_headers(spark, (1, 7), (2, 7), (3, 8), (3, 8), (4, None))
    job = ProductStatsStream(spark, str(tmp_path), headers_df)
    batches = [
        [(1, 10), (4, 11), (None, 10), (9, 12)],
        [],
        [(2, 10), (3, 10), (4, 11), (1, None)],
    ]
    for batch_id, lines in enumerate(batches):
        job.apply_batch(make_order_lines(spark, *lines), batch_id)
    assert collect_sorted_rows(job.read()) == [
        (None, 1, 1, 0.0, 1.0, 1.0),
        (10, 4, 2, 1.0, 2.0, 1.0),
        (11, 2, 2, 0.0, 1.0, 1.0),
    ]


def test_history_batch_is_scanned_once_each_for_headers_and_lines(spark, tmp_path):
    job = OrderHistoryStream(spark, str(tmp_path))
    batch_df = job.prepare(
        make_order_headers(spark, (1, 7)), make_order_lines(spark, (1, 10), (2, 11))
    )
    instrumented_df, rows_read = with_read_counter(batch_df)
    job.apply_batch(instrumented_df, 0)
    assert (job.read().count(), job.waiting_lines().count()) == (1, 1)
    assert rows_read.value == 2 * batch_df.count()


def test_failed_history_batch_does_not_leak_cached_rdds(spark, tmp_path, monkeypatch):
    job = OrderHistoryStream(spark, str(tmp_path))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def failing_append(df, batch_id):
        raise OSError("made-up outage")

    monkeypatch.setattr(job.history, "append", failing_append)
    cached_before = set(get_cached_rdds())
    with pytest.raises(OSError, match="made-up outage"):
        job.apply_batch(
            job.prepare(
                make_order_headers(spark, (1, 7)), make_order_lines(spark, (1, 10))
            ),
            0,
        )
    assert set(get_cached_rdds()) <= cached_before


def test_history_handles_null_duplicate_and_missing_rows(spark, tmp_path):
    job = OrderHistoryStream(spark, str(tmp_path))
    batches = [
        ([(1, 7), (None, 6), (5, 9)], [(1, 10), (1, 10), (2, 11), (None, 12), (9, 13)]),
        ([], []),
        ([(2, None), (3, 8), (3, 8)], [(1, None), (3, 14)]),
    ]
    for batch_id, (headers, lines) in enumerate(batches):
        job.apply_batch(
            job.prepare(
                make_order_headers(spark, *headers), make_order_lines(spark, *lines)
            ),
            batch_id,
        )
    history_df = job.read().select("order_id", "user_id", "product_id")
    assert collect_sorted_rows(history_df) == [
        (1, 7, None),
        *[(1, 7, 10)] * 2,
        (2, None, 11),
        *[(3, 8, 14)] * 2,
    ]
    assert collect_sorted_rows(
        job.waiting_lines().select("order_id", "product_id")
    ) == [(None, 12), (9, 13)]


def is_exported_compressed(lines_df, output_dir):
    tables = Tables({"prior_lines": lines_df}.get)
    features._export_features(
        lines_df.sparkSession.range(1), tables, str(output_dir), None
    )
    return any(output_dir.glob("features.csv/*.gz"))


def test_compression_check_avoids_full_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "MAX_PLAIN_EXPORT_LINES", 150)
    lines_df, rows_read = with_read_counter(spark.range(2000, numPartitions=20))
    assert is_exported_compressed(lines_df, tmp_path)
    assert rows_read.value <= 500


@pytest.mark.parametrize("count", [0, 3, 4])
def test_compression_threshold_counts_null_and_duplicate_lines(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(features, "MAX_PLAIN_EXPORT_LINES", 3)
    make_order_lines(spark, *[(None, None)] * count).write.parquet(f"{tmp_path}/lines")
    assert is_exported_compressed(
        spark.read.parquet(f"{tmp_path}/lines"), tmp_path
    ) == (count > 3)
