"""Alternative feature formulas for experiments. All are disabled by default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide


def purchases_per_buyer() -> Column:
    """Return a variant of ``prod_reorder_times`` that includes each buyer's first purchase."""
    return 1 + safe_divide("prod_reorders", "prod_distinct_user")


def inclusive_order_rate() -> Column:
    """Return ``up_order_rate_since_first_order`` with the first purchase's order also counted."""
    return safe_divide(
        "up_orders", F.col("user_orders").cast("long") - F.col("up_first_order") + 1
    )


def user_propensity() -> Column:
    """Return the user-product purchase rate weighted by the pair's purchase count."""
    return F.col("up_orders") * safe_divide("up_orders", "user_orders")
