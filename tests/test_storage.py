"""Tests for table storage: exactly-once batch writes, output locations and file layout."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from basketcast.plans import features, history, ingestion
from basketcast.sources import batched, workspace
from basketcast.sources.batched import AppendTable, UpsertTable
from basketcast.sources.filesystem import exists
from basketcast.sources.lookups import build_id_pushdown_filter
from basketcast.sources.schemas import AISLES
from basketcast.sources.tables import read_table, create_local_table, store_table
from basketcast.sources.versions import new_version, resolve_read_path
from tests.support import get_file_mtimes, collect_sorted_rows


def aisles(spark, *rows):
    return create_local_table(spark, rows, AISLES)


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    original_df = store_table(aisles(spark, (1, "tea")), str(tmp_path), "aisles")
    with pytest.raises(OSError), new_version(
        spark, f"{tmp_path}/aisles.parquet"
    ) as path:
        aisles(spark, (9, "unfinished")).write.parquet(path)
        raise OSError("made-up outage")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "aisles")) == [
        (1, "tea")
    ]

    store_table(aisles(spark, (2, "milk")), str(tmp_path), "aisles")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "aisles")) == [
        (2, "milk")
    ]
    assert collect_sorted_rows(original_df) == [(1, "tea")]


def test_does_not_overwrite_externally_written_table(spark, tmp_path):
    aisles(spark, (1, "tea")).write.parquet(f"{tmp_path}/aisles.parquet")
    with pytest.raises(FileExistsError):
        store_table(aisles(spark, (2, "milk")), str(tmp_path), "aisles")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "aisles")) == [
        (1, "tea")
    ]


def test_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), AISLES)
    aisles(spark, (9, "unfinished")).write.parquet(f"{tmp_path}/batch-0/v000001")
    assert collect_sorted_rows(table.read()) == []

    table.append(aisles(spark, (1, "tea")), 0)
    table.append(aisles(spark, (1, "tea"), (2, "replayed")), 0)
    table.append(aisles(spark, (1, "tea")), 1)
    assert collect_sorted_rows(table.read()) == [(1, "tea"), (1, "tea")]


@pytest.mark.parametrize("compact_every", [2, 3, 8])
def test_upsert_keeps_latest_record_per_key(
    spark, tmp_path, monkeypatch, compact_every
):
    monkeypatch.setattr(batched, "COMPACT_EVERY", compact_every)
    table = UpsertTable(spark, str(tmp_path), AISLES, ["aisle_id"])
    table.upsert(aisles(spark, (1, "tea"), (2, "milk"), (3, "fruit")), 0)
    table.upsert(aisles(spark, (2, None), (4, "bread")), 1)
    table.upsert(aisles(spark, (4, "bakery")), 2)
    table.upsert(aisles(spark, (1, "stale")), 1)

    assert len(table.live_folders()) == {2: 2, 3: 1, 8: 3}[compact_every]
    assert collect_sorted_rows(table.read()) == [
        (1, "tea"),
        (2, None),
        (3, "fruit"),
        (4, "bakery"),
    ]
    assert collect_sorted_rows(
        table.read(matching=aisles(spark, (4, ""), (5, "")))
    ) == [(4, "bakery")]
    changes_df = table.read_changes(since=1).select("aisle_id", "change_kind")
    assert collect_sorted_rows(changes_df) == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "unchanged"),
        (4, "inserted"),
    ]
    with pytest.raises(ValueError, match="out of turn"):
        table.upsert(aisles(spark, (1, "early")), 5)


def test_append_table_compacts_as_batches_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batched, "COMPACT_EVERY", 3)
    table = AppendTable(spark, str(tmp_path), AISLES)
    folder_counts = []
    for batch_id in range(11):
        assert table.next_batch_id() == batch_id
        table.append(aisles(spark, (batch_id % 4, "tea")), batch_id)
        folder_counts.append(len(table.live_folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert collect_sorted_rows(table.read()) == sorted(
        (batch_id % 4, "tea") for batch_id in range(11)
    )


@pytest.mark.parametrize("count", [0, 3, 700, 5000])
def test_lookup_returns_matching_rows_for_any_id_count(spark, tmp_path, count):
    aisles_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS aisle_id", "string(id) AS aisle"
    )
    aisles_df = aisles(spark, (-(2**63), "lowest"), (2**63 - 1, "highest")).union(
        aisles_df
    )
    table = AppendTable(spark, str(tmp_path), AISLES)
    table.append(aisles_df, 0)
    expected_df = aisles(spark, *aisles_df.head(count))
    assert collect_sorted_rows(
        table.read(matching=expected_df.select("aisle_id"))
    ) == collect_sorted_rows(expected_df)


def test_pushdown_filter_stays_selective_for_large_batch_with_late_ids(spark):
    stored_df = spark.range(1_000_000)
    batch_df = stored_df.where("id >= 990000 OR id % 9973 = 0")
    assert collect_sorted_rows(
        stored_df.where(build_id_pushdown_filter(batch_df, "id"))
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize(
    "job", [ingestion.upsert_catalog, features.merge_user_product_stats]
)
def test_merge_is_idempotent(spark, job, awkward_shop, tmp_path):
    first_result = collect_sorted_rows(job(spark, awkward_shop, str(tmp_path)))
    mtimes = get_file_mtimes(tmp_path, "*/batch-*/**/*")
    assert collect_sorted_rows(job(spark, awkward_shop, str(tmp_path))) == first_result
    assert mtimes and get_file_mtimes(tmp_path, "*/batch-*/**/*") == mtimes


def test_writes_valid_and_quarantined_lines_to_separate_partitions(
    spark, awkward_shop, tmp_path
):
    lines = collect_sorted_rows(
        ingestion.quarantine_lines(spark, awkward_shop, str(tmp_path))
    )
    folder = resolve_read_path(spark, f"{tmp_path}/lines.parquet")

    def read_partition(destination):
        return collect_sorted_rows(
            spark.read.parquet(f"{folder}/destination={destination}")
        )

    assert read_partition("prior") == [
        row for row in lines if row[0] == "prior" and row[-1] == "ok"
    ]
    assert read_partition("train") == [
        row for row in lines if row[0] == "train" and row[-1] == "ok"
    ]
    assert read_partition("quarantine") == [row for row in lines if row[-1] != "ok"]


def test_history_is_written_in_sorted_order(spark, medium_shop, tmp_path, either_route):
    history.purchase_sequence(spark, medium_shop, str(tmp_path))
    keys = [
        (row["user_id"], row["order_number"], row["product_id"])
        for part in sorted(
            Path(resolve_read_path(spark, f"{tmp_path}/history.parquet")).glob("part-*")
        )
        for row in pq.read_table(part).to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        workspace.shared_folder(spark).split(":")[-1] in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = workspace.scratch_folder(spark, "outside")
    with workspace.scratch_scope():
        scoped_folder = workspace.scratch_folder(spark, "inside")
        assert exists(spark, scoped_folder)
    assert exists(spark, unscoped_folder) and not exists(spark, scoped_folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
