"""End-to-end tests for the prediction pipeline and the CLI."""

import shutil
from dataclasses import fields, replace

import pytest

from basketcast import cli
from basketcast.operators.features.table import FeatureOptions, select_training_rows
from basketcast.operators.model.boosting import BoostingSettings
from basketcast.sources import csv_files
from basketcast.sources.schemas import BASKETS
from basketcast.sources.tables import open_tables, read_table
from basketcast.streaming.statistics import ProductStatsStream
from tests.shops import WORKED_EXAMPLE, get_staple_products
from tests.support import collect_sorted_rows, write_rows

FAST_SETTINGS = BoostingSettings(rounds=3, max_depth=4)


def reused(pipeline, **kwargs):
    return [report.stage for report in pipeline.run(**kwargs) if report.reused]


def test_cli_predicts_staple_baskets_from_csv(spark, habitual_shop, tmp_path):
    csv_files.export_csv_inputs(
        spark, open_tables(spark, habitual_shop), f"{tmp_path}/in"
    )
    flags = ["--rounds", "3", "--user-propensity", "--single-file"]
    cli.main(["predict", f"{tmp_path}/in", f"{tmp_path}/out", *flags])

    baskets = collect_sorted_rows(
        csv_files.scan_csv(spark, f"{tmp_path}/out/baskets.csv", BASKETS)
    )
    assert (
        collect_sorted_rows(
            csv_files.scan_csv(spark, f"{tmp_path}/out/submit.csv", BASKETS)
        )
        == baskets
    )
    assert [order_id for order_id, _ in baskets] == [
        8 * user + 8 for user in range(0, 300, 4)
    ]
    exact_matches = [
        set(products.split()) == set(map(str, get_staple_products(order_id // 8 - 1)))
        for order_id, products in baskets
    ]
    assert sum(exact_matches) > 0.7 * len(baskets)


def test_cli_lists_and_runs_jobs(spark, worked_shop, tmp_path, capsys):
    cli.main(["jobs"])
    assert "user_favourites" in capsys.readouterr().out
    cli.main(["run", "user_favourites", worked_shop, str(tmp_path)])
    assert read_table(spark, f"{tmp_path}/results", "user_favourites").count() == 4


def test_cli_runs_streaming_job(spark, worked_shop, tmp_path):
    write_rows(
        tmp_path / "prior_lines" / "0.parquet",
        "prior_lines",
        WORKED_EXAMPLE["prior_lines"],
    )
    command = ["stream", "product_stats", str(tmp_path), f"{tmp_path}/out"]
    with pytest.raises(SystemExit, match="--data-dir"):
        cli.main(command)
    cli.main([*command, "--data-dir", worked_shop])
    headers_df = open_tables(spark, worked_shop).order_headers
    stats_df = ProductStatsStream(spark, f"{tmp_path}/out", headers_df).read()
    assert [row[:2] for row in collect_sorted_rows(stats_df)] == [
        (10, 5),
        (11, 2),
        (20, 3),
        (30, 2),
    ]
