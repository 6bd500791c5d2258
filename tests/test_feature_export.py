"""Test that large feature exports limit shuffle and output size without losing data."""

from basketcast.plans import features
from basketcast.sources.csv_files import scan_csv
from basketcast.sources.tables import open_tables
from tests.support import assert_same_table


def test_large_export_is_compressed(spark, small_shop, tmp_path, monkeypatch):
    uncompressed_df = features.feature_table(spark, small_shop, f"{tmp_path}/plain")
    monkeypatch.setattr(features, "MAX_PLAIN_EXPORT_LINES", 100)
    features.feature_table(spark, small_shop, f"{tmp_path}/packed")

    def get_total_bytes(pattern):
        return sum(path.stat().st_size for path in tmp_path.glob(pattern))

    assert get_total_bytes("packed/**/part-*.csv") == 0
    assert (
        0
        < get_total_bytes("packed/**/part-*.csv.gz")
        < get_total_bytes("plain/**/part-*.csv") / 3
    )
    assert_same_table(
        scan_csv(spark, f"{tmp_path}/packed/features.csv", uncompressed_df.schema),
        uncompressed_df,
    )


def test_compressed_export_round_trips(spark, awkward_shop):
    exported_df = features.exported_features(spark, awkward_shop, compress=True)
    assert all(name.endswith(".csv.gz") for name in exported_df.inputFiles())
    assert_same_table(exported_df, features.feature_table(spark, awkward_shop))


def test_order_lines_are_shuffled_before_aggregation(spark, small_shop, capsys):
    features.compute_history_totals(
        open_tables(spark, small_shop), descriptive=True
    ).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index(
        "Exchange hashpartitioning(user_id"
    )
