"""DuckDB SQL reference queries for the feature jobs, computed directly from the order lines."""

from basketcast.operators.features.names import (
    FEATURES,
    MODEL_INPUTS,
    PRODUCT_FEATURES,
    PROFILE_FEATURES,
    RATE_FEATURES,
)
from basketcast.plans.history_sql import ORDER_HISTORY, TARGET_ORDERS

_INPUTS = ", ".join(MODEL_INPUTS)

# Shared CTEs for all intermediate feature tables; a query evaluates only those it references.
FEATURE_CTES = f"""
WITH history AS ({ORDER_HISTORY}),
targets AS ({TARGET_ORDERS}),
product_stats AS (
    SELECT product_id, count(*) AS prod_orders, count(DISTINCT user_id) AS prod_distinct_user,
           count(*) FILTER (nth = 2) AS prod_repeat_users, sum(reordered)::BIGINT AS prod_reorders,
           round_even(avg(add_to_cart_order), 0)::INT AS prod_add_to_cart,
           round_even(avg(order_dow), 0)::INT AS prod_mean_dow,
           round_even(avg(order_hour_of_day), 0)::INT AS prod_mean_hour,
           round_even(avg(order_id), 0) AS mean_order_id, max(order_id) AS max_order_id,
           count(DISTINCT order_id) AS prod_distinct_ord
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id) AS nth FROM history)
    GROUP BY product_id
),
product_features AS (
    SELECT *, mean_order_id / (SELECT nullif(max(order_id), 0) FROM history) AS prod_mean_order,
           max_order_id / (SELECT nullif(max(order_id), 0) FROM history) AS prod_recent_order,
           prod_repeat_users / prod_distinct_user AS prod_reorder_probability,
           prod_reorders / prod_distinct_user AS prod_reorder_times,
           prod_reorders / prod_orders AS prod_reorder_ratio,
           prod_reorder_ratio * prod_reorders AS prod_reorder_quotient
    FROM product_stats
),
order_stats AS (
    SELECT user_id, max(order_number) AS user_orders,
           coalesce(sum(days_since_prior_order), 0) AS user_period,
           avg(days_since_prior_order) AS user_mean_days_since_prior,
           max(order_id) AS user_max_order_id,
           round_even(avg(order_dow), 0)::INT AS user_mean_dow,
           round_even(avg(order_hour_of_day), 0)::INT AS user_mean_hour
    FROM order_headers WHERE eval_set = 'prior' GROUP BY user_id
),
basket_stats AS (
    SELECT user_id, count(*) AS user_total_products,
           count(DISTINCT product_id) AS user_distinct_products,
           count(*) FILTER (reordered = 1) / nullif(count(*) FILTER (order_number > 1), 0)
               AS user_reorder_ratio,
           round_even(avg(add_to_cart_order), 0)::INT AS user_add_to_cart,
           sum(order_number)::BIGINT AS user_order_sum,
           count(*) FILTER (order_number > 1 AND reordered <> 1) AS user_new_products
    FROM history GROUP BY user_id
),
users AS (
    SELECT *, user_max_order_id / (SELECT nullif(max(order_id), 0) FROM history) AS user_mean_order,
           user_distinct_products AS user_distinct_prod,
           user_total_products / nullif(user_orders, 0) AS user_average_basket,
           if(user_orders > 1, user_new_products / (user_orders - 1), 0) AS first_orders
    FROM order_stats JOIN basket_stats USING (user_id)
),
profiles AS (SELECT * FROM targets JOIN users USING (user_id)),
pairs AS (
    SELECT user_id, product_id, count(*) AS up_orders, min(order_number) AS up_first_order,
           max(order_number) AS up_last_order, avg(add_to_cart_order) AS up_average_cart_position,
           avg(days_since_prior_order) AS up_mean_gap,
           coalesce(sum(order_number) FILTER (reordered = 1), 0)::BIGINT AS sum_order
    FROM history GROUP BY user_id, product_id
),
candidates AS (
    SELECT *, coalesce(user_orders * up_mean_gap / nullif(user_period, 0), 0)
               AS prod_user_mean_days_since_prior,
           up_orders / nullif(user_orders, 0) AS up_order_rate,
           user_orders - up_last_order AS up_orders_since_last_order,
           coalesce(up_orders / nullif(user_orders - up_first_order, 0), 0)
               AS up_order_rate_since_first_order,
           sum_order / up_orders AS recent_ratio,
           up_last_order / nullif(user_orders, 0) AS prod_user_recent,
           sum_order / nullif(user_order_sum, 0) AS user_prod_recent_quotient,
           up_average_cart_position / nullif(up_last_order, 0) AS user_product_priority
    FROM pairs JOIN profiles USING (user_id) JOIN product_features USING (product_id)
    LEFT JOIN (SELECT user_id, product_id, max(reordered) AS reordered
               FROM train_lines JOIN order_headers USING (order_id) GROUP BY ALL)
        USING (user_id, product_id)
),
placed AS (SELECT * FROM candidates JOIN products USING (product_id)),
by_level AS (
    SELECT 'aisle' AS category_level, aisle_id AS category_id, * FROM placed
    UNION ALL SELECT 'department', department_id, * FROM placed
),
category_stats AS (
    SELECT category_level, category_id, sum(prod_orders)::DECIMAL(38, 0) AS weighted_lines,
           sum(prod_reorders)::DECIMAL(38, 0) AS weighted_reorders,
           weighted_reorders / weighted_lines AS reorder_ratio,
           count(DISTINCT user_id) AS user_count, count(DISTINCT order_id) AS order_count
    FROM by_level WHERE eval_set = 'train' GROUP BY category_level, category_id
),
category_counts AS (
    SELECT *, product_count = max(product_count) OVER (PARTITION BY user_id, category_level)
        AS is_top
    FROM (SELECT user_id, category_level, category_id, count(DISTINCT product_id) AS product_count
          FROM by_level GROUP BY ALL)
),
favourites AS (
    SELECT user_id, min(category_id) FILTER (category_level = 'aisle') AS user_fav_aisle,
           min(category_id) FILTER (category_level = 'department') AS user_fav_dept
    FROM category_counts WHERE is_top GROUP BY user_id
),
features AS (
    SELECT p.*, user_fav_aisle, user_fav_dept,
           a.user_count AS aisle_users, a.order_count AS aisle_ordercnt,
           a.reorder_ratio AS aisle_reorder_ratio,
           d.user_count AS dept_users, d.order_count AS dept_ordercnt,
           d.reorder_ratio AS dept_reorder_ratio
    FROM placed p JOIN favourites USING (user_id)
    JOIN category_stats a ON a.category_level = 'aisle' AND a.category_id = p.aisle_id
    JOIN category_stats d ON d.category_level = 'department' AND d.category_id = p.department_id
)"""

FEATURE_TABLE = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, {", ".join(FEATURES)}, reordered FROM features
"""

PRUNED_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, {_INPUTS}, reordered FROM features
"""

TRAIN_SET = f"""{FEATURE_CTES}
SELECT order_id, product_id, {_INPUTS}, coalesce(reordered, 0) AS reordered
FROM features WHERE eval_set = 'train'
"""

TEST_SET = f"""{FEATURE_CTES}
SELECT order_id, product_id, {_INPUTS} FROM features WHERE eval_set = 'test'
"""

ASSEMBLED_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, eval_set, [coalesce(x, -1) FOR x IN [{_INPUTS}]] AS features,
       if(eval_set = 'train', coalesce(reordered, 0), NULL) AS reordered
FROM features WHERE eval_set IN ('train', 'test')
"""

PRODUCT_FEATURE_TABLE = f"""{FEATURE_CTES}
SELECT product_id, {", ".join(PRODUCT_FEATURES)} FROM product_features
"""

PRODUCT_RATIOS_AFTER_FIRST_ORDERS = f"""
SELECT product_id, count(*) AS prod_orders, count(DISTINCT user_id) AS prod_distinct_user,
       count(*) FILTER (nth = 2) / prod_distinct_user AS prod_reorder_probability,
       sum(reordered) / prod_distinct_user AS prod_reorder_times,
       avg(reordered) AS prod_reorder_ratio,
       avg(reordered) * sum(reordered) AS prod_reorder_quotient
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id) AS nth
      FROM ({ORDER_HISTORY}) WHERE order_number > 1)
GROUP BY product_id
"""

USER_ORDER_STATS = f"{FEATURE_CTES} SELECT * FROM order_stats"

USER_BASKET_STATS = f"{FEATURE_CTES} SELECT * FROM basket_stats"

USER_PROFILES = f"""{FEATURE_CTES}
SELECT order_id, user_id, eval_set, {", ".join(PROFILE_FEATURES)} FROM profiles
"""

USER_PRODUCT_STATS = f"{FEATURE_CTES} SELECT * FROM pairs"

USER_PRODUCT_RATIOS = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, prod_user_mean_days_since_prior, {", ".join(RATE_FEATURES)}
FROM candidates
"""

CANDIDATE_LABELS = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, eval_set, reordered FROM candidates
"""

VARIANT_FEATURES = f"""{FEATURE_CTES}
SELECT order_id, product_id, user_id, 1 + prod_reorder_times AS purchases_per_buyer,
       up_orders / nullif(user_orders - up_first_order + 1, 0) AS inclusive_order_rate,
       up_orders * up_orders / nullif(user_orders, 0) AS user_prop
FROM candidates
"""

CATEGORY_STATS = f"{FEATURE_CTES} SELECT * FROM category_stats"

USER_CATEGORY_COUNTS = f"{FEATURE_CTES} SELECT * FROM category_counts"

USER_FAVOURITES = f"{FEATURE_CTES} SELECT * FROM favourites"

MERGED_USER_PRODUCT_STATS = """
SELECT user_id, product_id, count(*) AS up_orders, min(order_number) AS up_first_order,
       max(order_number) AS up_last_order, avg(add_to_cart_order) AS up_average_cart_position,
       coalesce(sum(order_number) FILTER (reordered = 1), 0)::BIGINT AS sum_order,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, false AS is_new FROM prior_lines UNION ALL SELECT *, true FROM train_lines)
JOIN order_headers USING (order_id)
GROUP BY user_id, product_id
"""
