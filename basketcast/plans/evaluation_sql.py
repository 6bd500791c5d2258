"""DuckDB SQL reference queries for the evaluation jobs."""

from basketcast.plans.baskets_sql import (
    FREQUENCY_CANDIDATES,
    SCORED_CANDIDATES,
    build_basket_ctes,
)

_OUTCOMES = f"SELECT * FROM ({SCORED_CANDIDATES}) WHERE reordered IS NOT NULL"

# F1 of the predicted ``basket`` against ``truth``, both lists of strings.
_F1 = "2 * len(list_intersect(basket, truth)) / (len(basket) + len(truth))"


def _product_list_sql(condition: str) -> str:
    return f"list(product_id::VARCHAR) FILTER ({condition})"


def _basket_items_sql(condition: str) -> str:
    return f"coalesce({_product_list_sql(condition)}, ['None'])"


_BEST_BASKET = f"list_concat({_product_list_sql('score_rank <= k')}, if(bool_or(with_none), ['None'], []))"

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT positive_class,
           count(*) FILTER (said = positive_class AND reordered = positive_class) AS tp,
           count(*) FILTER (said = positive_class AND reordered <> positive_class) AS fp,
           count(*) FILTER (said <> positive_class AND reordered = positive_class) AS fn,
           count(*) FILTER (said <> positive_class AND reordered <> positive_class) AS tn,
           nullif(tp + fp + fn + tn, 0) AS n,
           ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM (VALUES (0), (1)) classes(positive_class)
    LEFT JOIN (SELECT (score > 0.19::DOUBLE)::INT AS said, reordered FROM ({_OUTCOMES})) ON true
    GROUP BY positive_class
)
SELECT positive_class, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS positive_predictive_value,
       tn / nullif(tn + fn, 0) AS negative_predictive_value
FROM cells
"""


def _binomial_tail_sql(successes: str, rate: str) -> str:
    """Build SQL that sums the binomial upper tail probability for ``n`` trials, term by term."""
    log_term = f"lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln({rate})"
    terms = f"[exp({log_term} + (n - i) * ln(1 - {rate})) FOR i IN range({successes}, n + 1)]"
    return f"CASE WHEN {successes} = 0 OR {rate} = 1 THEN 1 ELSE list_sum({terms}) END"


def _zero_if_negligible_sql(probability: str) -> str:
    return f"if({probability} < 1e-100, 0, {probability})"


# Both confidence bounds are found by bisection; the chi-squared tail uses Craig's integral.
ACCURACY_SIGNIFICANCE = f"""
WITH RECURSIVE cells AS (
    SELECT tp, fp, fn, tn, nullif(tp + fp + fn + tn, 0) AS n, tp + tn AS correct,
           greatest(tp + fn, fp + tn) / n AS guess,
           greatest(abs(fp - fn) - 1, 0) ** 2 / nullif(fp + fn, 0) AS statistic
    FROM ({CONFUSION_MATRIX}) WHERE positive_class = 0
), halvings AS (
    SELECT of_correct, n, if(of_correct, correct, n - correct) AS k,
           0::DOUBLE AS low, k / n AS span, 0 AS step
    FROM (SELECT *, unnest([true, false]) AS of_correct FROM cells)
    UNION ALL
    SELECT of_correct, n, k, if({_binomial_tail_sql("k", "middle")} < 0.025, middle, low),
           span / 2, step + 1
    FROM (SELECT *, low + span / 2 AS middle FROM halvings WHERE step < 50)
), tests AS (
    SELECT *, if(n IS NULL, NULL, {_binomial_tail_sql("correct", "guess")}) AS as_good,
           list_avg([exp(-statistic / 2 / sin((i + 0.5) * pi() / 2e5) ** 2) FOR i IN range(100000)])
               AS as_lopsided
    FROM cells
)
SELECT coalesce(n, 0) AS row_count, correct,
       (SELECT max(low) FROM halvings WHERE of_correct AND n > 0) AS accuracy_lower,
       (SELECT 1 - max(low) FROM halvings WHERE NOT of_correct AND n > 0) AS accuracy_upper,
       guess AS no_information_rate, {_zero_if_negligible_sql("as_good")} AS accuracy_p_value,
       statistic AS mcnemar_statistic, {_zero_if_negligible_sql("as_lopsided")} AS mcnemar_p_value,
       (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
FROM tests
"""

SCORE_QUALITY = f"""
SELECT count(*) AS row_count, count(*) FILTER (reordered = 1) AS positives,
       count(*) FILTER (score < 0 OR score > 1) AS out_of_range,
       avg(-(reordered * ln(q) + (1 - reordered) * ln(1 - q))) AS logloss,
       avg(pow(p - reordered, 2)) AS mse,
       (sum(midrank * reordered) - positives * (positives + 1) / 2)
           / nullif(positives * (row_count - positives), 0) AS auc
FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS q,
             (rank() OVER (ORDER BY p) + count(*) OVER (ORDER BY p)) / 2 AS midrank
      FROM ({_OUTCOMES}))
"""

SCORE_CALIBRATION = f"""
SELECT least(floor(10 * p), 9)::INT AS score_bin, count(*) AS row_count,
       count(*) FILTER (reordered = 1) AS positives, avg(p) AS mean_score,
       positives / row_count AS reorder_rate
FROM ({_OUTCOMES}) GROUP BY score_bin
"""

ACHIEVED_F1 = f"""{build_basket_ctes(_OUTCOMES)}
SELECT order_id, len(basket)::INT AS basket_size, len(truth)::INT AS truth_size,
       len(list_intersect(basket, truth))::INT AS hits, {_F1} AS f1
FROM (SELECT order_id, {_BEST_BASKET} AS basket, {_basket_items_sql("reordered = 1")} AS truth
      FROM ranked JOIN decisions USING (order_id) GROUP BY order_id)
"""

CUTOFF_SWEEP = f"""
WITH baskets AS (
    SELECT cutoff_percent, {_basket_items_sql("score > cutoff_percent / 100")} AS basket,
           {_basket_items_sql("reordered = 1")} AS truth
    FROM (SELECT *, unnest(range(1, 100)) AS cutoff_percent FROM ({_OUTCOMES}))
    GROUP BY cutoff_percent, order_id
)
SELECT cutoff_percent::INT AS cutoff_percent,
       coalesce(sum(len(basket)) FILTER (basket <> ['None']), 0)::BIGINT AS chosen_products,
       count(*) FILTER (basket = ['None']) AS none_baskets, avg({_F1}) AS mean_f1
FROM range(1, 100) cutoffs(cutoff_percent) LEFT JOIN baskets USING (cutoff_percent)
GROUP BY cutoff_percent
"""

_TRAIN_CANDIDATES = f"""
SELECT *, up_last_order = max(up_last_order) OVER (PARTITION BY order_id) AS in_last_order
FROM ({FREQUENCY_CANDIDATES}) WHERE eval_set = 'train'
"""

BASKET_RULE_COMPARISON = f"""{build_basket_ctes(_TRAIN_CANDIDATES)},
predictions AS (
    UNPIVOT (SELECT order_id, ['None'] AS "none", {_basket_items_sql("true")} AS all_history,
                    {_basket_items_sql("in_last_order")} AS last_order, {_basket_items_sql("p > 0.19::DOUBLE")} AS cutoff,
                    {_BEST_BASKET} AS best_f1
             FROM ranked JOIN decisions USING (order_id) GROUP BY order_id)
    ON COLUMNS(* EXCLUDE (order_id)) INTO NAME rule_name VALUE basket
),
matches AS (
    SELECT rule_name, basket, coalesce(bought, ['None']) AS truth
    FROM predictions LEFT JOIN (SELECT order_id, list(DISTINCT product_id::VARCHAR) AS bought
                                FROM train_lines WHERE reordered = 1 GROUP BY order_id)
        USING (order_id)
)
SELECT rule_name, count(basket) AS order_count, avg({_F1}) AS mean_f1, avg(len(basket)) AS mean_size
FROM unnest(['none', 'all_history', 'last_order', 'cutoff', 'best_f1']) rules(rule_name)
LEFT JOIN matches USING (rule_name) GROUP BY rule_name
"""

BACKTEST = f"""
WITH purchases AS (
    SELECT DISTINCT user_id, product_id,
           dense_rank() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS step
    FROM prior_lines JOIN order_headers USING (order_id)
),
counts AS (
    SELECT user_id, t, product_id, count(*) FILTER (step < t) AS earlier,
           bool_or(step = t) AS bought
    FROM (SELECT DISTINCT user_id, step AS t FROM purchases WHERE step > 1)
    JOIN purchases USING (user_id) GROUP BY user_id, t, product_id
)
SELECT t::INT AS order_step, count(*) AS order_count, avg({_F1}) AS mean_f1
FROM (SELECT t, {_basket_items_sql("100 * earlier > 19 * t")} AS basket,
             {_basket_items_sql("bought AND earlier > 0")} AS truth
      FROM counts GROUP BY user_id, t)
GROUP BY t
"""
