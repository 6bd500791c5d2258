"""Single-file writes produce byte-identical output regardless of partitioning."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketcast.plans import baskets
from basketcast.session import derived_session
from basketcast.sources import filesystem
from basketcast.sources.single_file import write_csv_file, write_lines
from basketcast.sources.tables import create_local_table
from tests.support import collect_sorted_rows


def make_partitioned_numbers(spark, count, **settings):
    session = derived_session(
        spark, {"spark.sql.adaptive.enabled": "false", **settings}
    )
    return session.range(count, numPartitions=5).selectExpr(f"{count // 2} - id AS n")


@pytest.fixture
def foreign_folder(spark, tmp_path):
    """Mount ``tmp_path`` through ViewFS so Hadoop treats it as a non-local file system."""
    mount_table = f"mounts{random.getrandbits(32)}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.mark.parametrize("settings", [{}, {"spark.sql.files.maxRecordsPerFile": 900}])
def test_concatenates_part_files_in_order_with_single_header(spark, tmp_path, settings):
    folder = tmp_path / "new folder é"
    write_csv_file(
        make_partitioned_numbers(spark, 20_000, **settings), f"{folder}/n.csv", ["n"]
    )
    assert (folder / "n.csv").read_text().split("\n") == [
        "n",
        *map(str, range(-9999, 10_001)),
        "",
    ]
    assert [path.name for path in folder.iterdir()] == ["n.csv"]


def test_serializes_csv_values_unambiguously(spark, tmp_path):
    strings = [None, "", " a,b\\", "a;b", 'é"', "a\rb"]
    numbers = [None, 7.0, -0.5, 1.25e10, 1e-5, 5e-324]
    df = create_local_table(
        spark, zip(range(6), strings, numbers), "n int, `a;b` string, `c.d` double"
    )
    write_csv_file(df, f"{tmp_path}/odd.csv", ["n"], separator=";")
    assert (tmp_path / "odd.csv").read_bytes().decode().split("\n") == [
        *('n;"a;b";c.d', "0;;", '1;"";7.0', r"2; a,b\;-0.5", '3;"a;b";12500000000.0'),
        *('4;"é""";0.00001', f'5;"a\rb";0.{"0" * 323}49', ""),
    ]


def test_rerun_overwrites_submission_and_archives_previous_version(
    spark, awkward_shop, empty_shop, tmp_path
):
    basket_rows = collect_sorted_rows(baskets.optimal_baskets(spark, awkward_shop))
    header = '"order_id","products"\n'
    expected = header + "".join(
        f'{order_id},"{products}"\n' for order_id, products in basket_rows
    )
    baskets.publish_submission_file(spark, awkward_shop, str(tmp_path))
    assert (tmp_path / "submit.csv").read_bytes() == expected.encode()

    baskets.publish_submission_file(spark, empty_shop, str(tmp_path))
    assert (tmp_path / "submit.csv").read_text() == header
    assert (tmp_path / "submit.csv.earlier" / "v000001").read_text() == expected


def test_failed_write_preserves_file_and_directory_target_is_rejected(spark, tmp_path):
    (tmp_path / "n.txt").write_text("keep me")
    with pytest.raises(Exception, match="made-up outage"):
        failing_col = F.raise_error("made-up outage").cast("string")
        write_lines(spark.range(3), failing_col, f"{tmp_path}/n.txt")
    with pytest.raises(IsADirectoryError):
        write_lines(spark.range(3), F.lit("x"), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "n.txt": "keep me"
    }


def test_fails_fast_when_filesystem_lacks_concat(spark, foreign_folder, tmp_path):
    with pytest.raises(OSError, match="cannot join files"):
        write_lines(spark.range(3), F.lit("x"), f"{foreign_folder}/n.txt")
    assert not any(tmp_path.iterdir())


def test_uses_native_concat_when_filesystem_supports_it(
    spark, foreign_folder, tmp_path, monkeypatch
):
    original_open = filesystem._open
    parts_per_call = []

    class ConcatFileSystem:
        """File system wrapper that adds ``concat`` and enforces the HDFS preconditions for it."""

        def __init__(self, fs):
            self.plain = fs

        def __getattr__(self, name):
            return (
                (lambda *_: True)
                if name == "hasPathCapability"
                else getattr(self.plain, name)
            )

        def concat(self, target, sources):
            uris = (path.toString() for path in (target, *sources))
            dest, *parts = (
                Path(uri.replace(foreign_folder, str(tmp_path))) for uri in uris
            )
            assert all(
                part.parent == dest.parent and part.stat().st_size for part in parts
            )
            dest.write_bytes(b"".join(path.read_bytes() for path in (dest, *parts)))
            parts_per_call.append(len(parts))

    def open_with_concat(session, path):
        fs, hadoop_path = original_open(session, path)
        return ConcatFileSystem(fs), hadoop_path

    monkeypatch.setattr(filesystem, "_open", open_with_concat)
    monkeypatch.setattr(filesystem, "_FILES_PER_CALL", 5)
    write_csv_file(
        make_partitioned_numbers(spark, 1000), f"{foreign_folder}/n.csv", ["n"]
    )
    assert (tmp_path / "n.csv").read_text().split() == [
        "n",
        *map(str, range(-499, 501)),
    ]
    assert parts_per_call == [5, 3]
