"""Column expressions for formatting baskets and evaluating them against actual purchases."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import ColumnOrName, as_column

# Sentinel item for an order with no reordered products.
NONE_ITEM = "None"


def format_basket(items: Column, with_none: Column) -> Column:
    """Format product IDs as a space-separated string, appending None if ``with_none`` is true."""
    return F.concat_ws(" ", items.cast("array<string>"), F.when(with_none, NONE_ITEM))


class BasketMatch(NamedTuple):
    """Item counts for a predicted and a ground-truth basket. None counts as an item in both."""

    basket_size: Column
    truth_size: Column
    hits: Column

    @property
    def f1(self) -> Column:
        """The harmonic mean of precision and recall."""
        return 2 * self.hits / (self.basket_size + self.truth_size)


def match_basket(
    predicted_count: ColumnOrName,
    actual_count: ColumnOrName,
    hit_count: ColumnOrName,
    with_none: ColumnOrName | None = None,
) -> BasketMatch:
    """Build a BasketMatch from the counts of predicted, actual and correctly predicted products.

    An empty basket counts as the single item None; ``with_none`` also adds None to a non-empty
    prediction.
    """
    predicted_count = as_column(predicted_count)
    actual_count = as_column(actual_count)
    predicts_none = predicted_count == 0
    if with_none is not None:
        predicts_none |= as_column(with_none)
    return BasketMatch(
        basket_size=predicted_count + predicts_none.cast("int"),
        truth_size=F.greatest(actual_count, F.lit(1)),
        hits=as_column(hit_count) + (predicts_none & (actual_count == 0)).cast("int"),
    )
