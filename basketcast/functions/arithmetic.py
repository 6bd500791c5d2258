"""Arithmetic helpers with consistent null, zero and rounding semantics for features and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Probabilities below this are reported as 0.
UNDERFLOW_THRESHOLD = 1e-100


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; a zero divisor gives null rather than an error, NaN or infinity."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even to avoid biasing rounded means."""
    return F.rint(value)


def clip(value: ColumnOrName, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(value <= low, low).when(value >= high, high).otherwise(value)


def flush_to_zero(probability: ColumnOrName) -> Column:
    """Set negligible probabilities to 0, so results do not depend on where underflow occurs."""
    probability = as_column(probability)
    return F.when(probability < UNDERFLOW_THRESHOLD, 0.0).otherwise(probability)
