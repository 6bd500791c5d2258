"""DataFrame helpers that operate on multiple columns at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns."""
    return df.fillna(0, subset=list(columns))


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, preserving column order. Casts to integer types truncate."""
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
