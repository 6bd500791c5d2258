"""Helpers for comparing tables and loading small test datasets into Spark and DuckDB."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from basketcast.sources.schemas import TABLE_SCHEMAS


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples as one Parquet file with the named input table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def get_file_mtimes(directory: Path, pattern: str) -> dict[Path, int]:
    """Return the modification time of each matching file, so tests can detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.glob(pattern)
        if path.is_file()
    }


def read_csv_rows(directory: Path) -> list[tuple[str, ...]]:
    """Read CSV files recursively with ``csv.reader``, in path order and skipping headers."""
    parts = (
        path.read_text().splitlines()[1:] for path in sorted(directory.rglob("*.csv"))
    )
    return [tuple(row) for lines in parts for row in csv.reader(lines)]


def f1_of(basket: Iterable, truth: Iterable) -> float:
    """Return the F1 score of two item sets, treating an empty set as ``{None}``."""
    basket = set(basket) or {None}
    truth = set(truth) or {None}
    return 2 * len(basket & truth) / (len(basket) + len(truth))


def best_basket(
    scores: Mapping[int, float], p_none: float | None = None
) -> list[int | None]:
    """Return the basket that maximizes expected F1 over the joint hit/miss distribution."""
    probs = {product: min(max(score, 0), 1) for product, score in scores.items()}
    ranked = sorted(probs, key=lambda product: (-probs[product], product))

    def compute_count_pmf(products: list[int]) -> np.ndarray:
        return reduce(
            np.convolve, ([1 - probs[p], probs[p]] for p in products), np.ones(1)
        )

    p_none = compute_count_pmf(ranked)[0] if p_none is None else p_none
    scored_baskets = []
    for k in range(len(ranked) + 1):
        joint = np.outer(compute_count_pmf(ranked[:k]), compute_count_pmf(ranked[k:]))
        hits, misses = np.indices(joint.shape)
        for basket, none_term in (
            ([*ranked[:k], None], 2 * p_none / (k + 2)),
            (ranked[:k], 0),
        ):
            sizes = np.maximum(len(basket) + hits + misses, 1)
            scored_baskets.append(
                (basket, (joint * 2 * hits / sizes).sum() + none_term)
            )
    max_f1 = max(f1 for _, f1 in scored_baskets)
    return next(basket for basket, f1 in scored_baskets if f1 >= max_f1 - 1e-12)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a directory of input tables and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats use ``rtol=1e-9``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(expected_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            # Near-zero coefficients are differences of large sums and need an absolute tolerance.
            atol = 1e-12 if name in ("correlation", "kappa") else 0
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, err_msg=name
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert not mismatches, f"{name}: {mismatches[:5]}"


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
