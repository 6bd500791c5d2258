"""DuckDB SQL reference queries for the individual feature engineering steps."""

from basketcast.operators.features.names import PRODUCT_FEATURES, PROFILE_FEATURES
from basketcast.plans.features_sql import FEATURE_CTES, VARIANT_FEATURES

PRODUCT_STATS = f"{FEATURE_CTES} SELECT * FROM product_stats"

PRODUCT_RATIOS = f"""{FEATURE_CTES}
SELECT product_id, prod_reorder_probability, prod_reorder_times, prod_reorder_ratio,
       prod_reorder_quotient
FROM product_features
"""

MAX_ORDER_ID = f"{FEATURE_CTES} SELECT max(order_id) AS max_order_id FROM history"

ORDER_ID_RECENCY = f"""{FEATURE_CTES}
SELECT product_id, prod_mean_order, prod_recent_order FROM product_features
"""

TYPICAL_CART_POSITIONS = f"""{FEATURE_CTES}
SELECT product_id, avg(add_to_cart_order) AS mean_position,
       round_even(avg(add_to_cart_order), 0) AS position
FROM history GROUP BY product_id
"""

WHOLE_DAY_RHYTHM = f"""{FEATURE_CTES}
SELECT user_id::VARCHAR AS user_id, user_orders::BIGINT AS user_orders,
       trunc(user_period)::BIGINT AS user_period,
       trunc(user_mean_days_since_prior)::BIGINT AS user_mean_days_since_prior
FROM order_stats
"""

AVERAGE_BASKETS = f"""{FEATURE_CTES}
SELECT user_id, user_orders, user_total_products, user_average_basket FROM users
"""

USER_NEW_PRODUCTS = f"""{FEATURE_CTES}
SELECT user_id, user_new_products FROM basket_stats WHERE user_new_products > 0
"""

NEW_PRODUCT_RATES = f"""{FEATURE_CTES}
SELECT user_id, user_orders, user_new_products, first_orders FROM users
"""

REORDER_RECENCY = f"""{FEATURE_CTES}
SELECT user_id, product_id, sum(order_number)::BIGINT AS sum_order
FROM history WHERE reordered = 1 GROUP BY user_id, product_id
"""

JOINED_CANDIDATE_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, up_orders, up_first_order, up_last_order,
       up_average_cart_position, {", ".join(PRODUCT_FEATURES + PROFILE_FEATURES)}
FROM candidates
"""

OPTIONAL_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, r.sum_order,
       nullif(user_new_products, 0) AS user_new_products
FROM candidates LEFT JOIN ({REORDER_RECENCY}) r USING (user_id, product_id)
"""

FILLED_OPTIONAL_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, sum_order, user_new_products FROM candidates
"""

LABELLED_CANDIDATES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, coalesce(reordered, 0) AS reordered
FROM candidates WHERE eval_set = 'train'
"""

CANDIDATE_CATEGORIES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, aisle_id, department_id FROM placed
"""

AISLE_STATS = f"""{FEATURE_CTES}
SELECT category_id AS aisle_id, * EXCLUDE (category_level, category_id)
FROM category_stats WHERE category_level = 'aisle'
"""

DEPARTMENT_STATS = f"""{FEATURE_CTES}
SELECT category_id AS department_id, * EXCLUDE (category_level, category_id)
FROM category_stats WHERE category_level = 'department'
"""

CATEGORY_REORDER_RATIOS = f"""{FEATURE_CTES}
SELECT category_level, category_id, reorder_ratio FROM category_stats
"""

CANDIDATE_CATEGORY_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, aisle_reorder_ratio, aisle_users, aisle_ordercnt,
       dept_reorder_ratio, dept_users, dept_ordercnt
FROM features
"""

TOP_CATEGORIES = (
    f"{FEATURE_CTES} SELECT * EXCLUDE (is_top) FROM category_counts WHERE is_top"
)

FAVOURITE_AISLES = f"{FEATURE_CTES} SELECT user_id, user_fav_aisle FROM favourites"

FAVOURITE_DEPARTMENTS = f"{FEATURE_CTES} SELECT user_id, user_fav_dept FROM favourites"

CANDIDATE_FAVOURITES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, user_fav_aisle, user_fav_dept
FROM placed JOIN favourites USING (user_id)
"""

PURCHASES_PER_BUYER = f"""{FEATURE_CTES}
SELECT product_id, 1 + prod_reorder_times AS purchases_per_buyer FROM product_features
"""

INCLUSIVE_ORDER_RATES = f"""
SELECT order_id, product_id, user_id, inclusive_order_rate FROM ({VARIANT_FEATURES})
"""

USER_PROPENSITIES = (
    f"SELECT order_id, product_id, user_id, user_prop FROM ({VARIANT_FEATURES})"
)
