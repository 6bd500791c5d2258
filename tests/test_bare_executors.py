"""Python tasks are serialized with their code, so executors do not need the library installed."""

import os
import subprocess
import sys
from pathlib import Path

import basketcast

ALL_TASK_TYPES_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from basketcast.operators.baskets.selection import optimal_baskets
from basketcast.operators.model import tree_tables
from basketcast.operators.model.boosting import BoostingSettings, ReorderModel
from basketcast.session import build_session
from basketcast.sources.csv_files import write_submission
from basketcast.sources.csv_records import locate_records

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
rows = spark.range(200).selectExpr("id AS order_id", "id % 2 AS product_id", "id % 2 AS reordered")
model = ReorderModel.fit(rows, BoostingSettings(rounds=1), ["product_id"])
nodes = tree_tables.with_row_counts(tree_tables.node_table(spark, model), rows)
assert tree_tables.explain_scores(model, rows).first().top_feature == "product_id"

path = write_submission(optimal_baskets(tree_tables.score_from_nodes(nodes, rows)), "output")
assert locate_records(spark, path).count() == 201
"""


def test_tasks_run_without_library_on_executors(tmp_path):
    library_path = str(Path(basketcast.__file__).parents[1])
    search_path = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    other_paths = (path for path in search_path if path != library_path)
    environment = {**os.environ, "PYTHONPATH": os.pathsep.join(other_paths)}
    command = [sys.executable, "-c", ALL_TASK_TYPES_SCRIPT, library_path]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
