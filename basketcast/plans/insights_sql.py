"""DuckDB SQL equivalents of the report jobs that produce exact results."""

from basketcast.operators.features.names import LABEL, MODEL_INPUTS
from basketcast.plans.features_sql import FEATURE_CTES, TRAIN_SET

TOP_REORDERED_PRODUCTS = f"""{FEATURE_CTES}
SELECT department_id, row_number() OVER (
           PARTITION BY department_id
           ORDER BY prod_reorder_probability DESC, prod_distinct_user DESC, product_id
       )::INT AS product_rank,
       product_id, product_name, aisle, department, prod_distinct_user AS buyers,
       prod_reorder_probability
FROM product_features JOIN products USING (product_id)
JOIN aisles USING (aisle_id) JOIN departments USING (department_id)
WHERE prod_distinct_user >= 10 QUALIFY product_rank <= 10
"""

REPEAT_PURCHASE_CURVES = f"""{FEATURE_CTES}
SELECT product_id, product_time::INT AS product_time, count(*) AS buyers,
       count(*) FILTER (up_orders > product_time) AS returning_buyers,
       returning_buyers / buyers AS return_rate
FROM (SELECT *, unnest(range(1, up_orders + 1)) AS product_time FROM pairs)
GROUP BY product_id, product_time
"""

REPURCHASE_INTERVALS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place
    FROM order_headers
),
spans AS (
    SELECT user_id, product_id, place AS later,
           lag(place) OVER (PARTITION BY user_id, product_id ORDER BY place) AS earlier
    FROM (SELECT DISTINCT order_id, product_id FROM prior_lines) JOIN numbered USING (order_id)
),
intervals AS (
    SELECT product_id, sum(coalesce(days_since_prior_order, 0)) AS days
    FROM spans JOIN numbered USING (user_id) WHERE place > earlier AND place <= later
    GROUP BY user_id, product_id, later
)
SELECT product_id, count(*) AS interval_count, avg(days) AS mean_days, median(days) AS median_days,
       max(days) AS max_days
FROM intervals GROUP BY product_id
"""

REORDER_RATES_BY_TIME = f"""{FEATURE_CTES}
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count, count(*) AS line_count,
       line_count / order_count AS average_basket, avg(reordered) AS reorder_ratio
FROM history GROUP BY order_dow, order_hour_of_day
"""

CANDIDATE_FUNNEL = f"""{FEATURE_CTES}
SELECT *, CASE WHEN candidates = 0 THEN 'no_history' WHEN in_catalog = 0 THEN 'not_in_catalog'
               WHEN retained = 0 THEN 'no_category_stats' ELSE 'ok' END AS status
FROM (SELECT order_id, user_id, eval_set,
             (SELECT count(*) FROM candidates WHERE order_id = t.order_id) AS candidates,
             (SELECT count(*) FROM placed WHERE order_id = t.order_id) AS in_catalog,
             (SELECT count(*) FROM features WHERE order_id = t.order_id) AS retained
      FROM targets t)
"""

CANDIDATE_COVERAGE = f"""{FEATURE_CTES}
SELECT department_id, count(*) AS purchases, count(up_orders) AS covered,
       covered / purchases AS coverage
FROM (SELECT DISTINCT order_id, product_id FROM train_lines) JOIN targets USING (order_id)
LEFT JOIN pairs USING (user_id, product_id) LEFT JOIN products USING (product_id)
WHERE eval_set = 'train' GROUP BY department_id
"""

FEATURE_PROFILE = f"""{FEATURE_CTES}
SELECT eval_set, feature, count(*) AS row_count, count(*) - count(x) AS null_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (SELECT eval_set, unnest({list(MODEL_INPUTS)}) AS feature,
             unnest([{", ".join(MODEL_INPUTS)}]) AS x
      FROM features WHERE eval_set IN ('train', 'test'))
GROUP BY eval_set, feature
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT order_id, product_id, unnest({[*MODEL_INPUTS, LABEL]}) AS feature,
           unnest([{", ".join(MODEL_INPUTS)}, {LABEL}]) AS x
    FROM ({TRAIN_SET})
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS row_count,
       if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x),
          corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (order_id, product_id) WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
"""
