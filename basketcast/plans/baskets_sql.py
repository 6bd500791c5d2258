"""DuckDB SQL reference queries for the basket jobs."""

from basketcast.plans.features_sql import FEATURE_CTES

SCORED_CANDIDATES = """
SELECT order_id, product_id, least(greatest(score, 0), 1) AS p, NULL::DOUBLE AS supplied_none,
       score, reordered
FROM (SELECT DISTINCT * FROM external_scores WHERE score IS NOT NULL)
"""

FREQUENCY_CANDIDATES = f"""{FEATURE_CTES}
SELECT order_id, product_id, NULL::DOUBLE AS supplied_none, user_id, eval_set, up_last_order,
       least(greatest(coalesce(up_orders / nullif(1 + user_orders, 0), 0), 0), 1) AS p
FROM candidates
"""

_CANDIDATES_WITH_USER_NONE_RATE = f"""
SELECT c.* REPLACE ((coalesce(z, 0) + 1) / (coalesce(m, 0) + 2) AS supplied_none)
FROM ({FREQUENCY_CANDIDATES}) c
LEFT JOIN (SELECT user_id, count(DISTINCT order_id) AS m,
                  m - count(DISTINCT order_id) FILTER (reordered = 1) AS z
           FROM prior_lines JOIN order_headers USING (order_id)
           WHERE order_number > 1 GROUP BY user_id) USING (user_id)
"""


def build_basket_ctes(candidates_sql: str) -> str:
    """Build the ``ranked``, ``curve``, ``decisions`` and ``baskets`` CTEs from a candidates query.

    Expected F1 is computed as an integral over ``t`` in [0, 1], using tanh-sinh quadrature.
    """
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY p DESC, product_id)::INT
            AS score_rank
        FROM ({candidates_sql})
    ),
    lists AS (
        SELECT order_id, count(*) AS candidates,
               coalesce(max(supplied_none), product(1 - p)) AS p_none
        FROM ranked GROUP BY order_id
    ),
    nodes AS (
        SELECT *, 1 / (1 + exp(-pi() * sinh(x))) AS t,
               pi() * cosh(x) / (2 + 2 * cosh(pi() * sinh(x))) / 32 AS weight
        FROM (SELECT order_id, score_rank AS k, p, unnest(range(-100, 108)) / 32 AS x FROM ranked)
    ),
    integrals AS (
        SELECT order_id, k, fsum(term) AS plain, fsum(term * t) AS lengthened
        FROM (SELECT *, 2 * weight * pow(t, k)
                        * product(1 - p + p * t) OVER (PARTITION BY order_id, x)
                        * sum(p / (1 - p + p * t)) OVER (PARTITION BY order_id, x ORDER BY k)
                        AS term
              FROM nodes)
        GROUP BY order_id, k
        UNION ALL SELECT order_id, 0, 0, 0 FROM lists
    ),
    curve AS (
        SELECT order_id, k, false AS with_none, plain AS expected_f1 FROM integrals
        UNION ALL SELECT order_id, k, true, lengthened + 2 * p_none / (k + 2)
        FROM integrals JOIN lists USING (order_id)
    ),
    decisions AS (
        SELECT DISTINCT ON (order_id) *
        FROM (SELECT * FROM curve
              QUALIFY expected_f1 >= max(expected_f1) OVER (PARTITION BY order_id) - 1e-12)
        JOIN lists USING (order_id) ORDER BY order_id, k, with_none DESC
    ),
    baskets AS (
        SELECT order_id, k, with_none, p_none, concat_ws(' ',
            string_agg(product_id::VARCHAR, ' ' ORDER BY score_rank) FILTER (score_rank <= k),
            if(with_none, 'None', NULL)) AS products
        FROM ranked JOIN decisions USING (order_id) GROUP BY order_id, k, with_none, p_none
    )"""


_SCORED_BASKET_CTES = build_basket_ctes(SCORED_CANDIDATES)

OPTIMAL_BASKETS = f"{_SCORED_BASKET_CTES} SELECT order_id, products FROM baskets"

SUBMISSION_LINES = f"""
SELECT row_number() OVER so_far AS line_number,
       (sum(strlen(line_text) + 1) OVER so_far - strlen(line_text) - 1)::BIGINT AS byte_offset,
       line_text
FROM (SELECT NULL AS order_id, '"order_id","products"' AS line_text
      UNION ALL SELECT order_id, order_id || ',"' || products || '"' FROM ({OPTIMAL_BASKETS}))
WINDOW so_far AS (ORDER BY order_id NULLS FIRST)
"""

DESCRIBED_BASKETS = (
    f"{_SCORED_BASKET_CTES} SELECT order_id, k, with_none, products FROM baskets"
)

RANKED_CANDIDATES = (
    f"{_SCORED_BASKET_CTES} SELECT order_id, product_id, p, score_rank FROM ranked"
)

EXPECTED_F1_CURVES = f"""{_SCORED_BASKET_CTES}
SELECT * REPLACE (if(expected_f1 < 1e-100, 0, expected_f1) AS expected_f1) FROM curve
"""

BEST_BASKET_SIZES = f"""{_SCORED_BASKET_CTES}
SELECT order_id, candidates, k, with_none, expected_f1 FROM decisions
"""

BASKET_ITEMS = f"""{_SCORED_BASKET_CTES}
SELECT order_id, product_id, score_rank, p, product_name
FROM ranked JOIN decisions USING (order_id) LEFT JOIN products USING (product_id)
WHERE score_rank <= k
"""

THRESHOLD_PREDICTIONS = f"""
SELECT order_id, product_id, score, (score > 0.19::DOUBLE)::INT AS predicted
FROM ({SCORED_CANDIDATES})
"""

THRESHOLD_BASKETS = f"""{_SCORED_BASKET_CTES}
SELECT order_id, (count(*) FILTER (p > 0.19::DOUBLE))::INT AS k, coalesce(
    string_agg(product_id::VARCHAR, ' ' ORDER BY score_rank) FILTER (p > 0.19::DOUBLE),
    'None') AS products
FROM ranked GROUP BY order_id
"""

NONE_PROBABILITIES = f"""
SELECT order_id, count(*) AS candidates, sum(p) AS expected_reorders,
       if(product(1 - p) < 1e-100, 0, product(1 - p)) AS p_none
FROM ({SCORED_CANDIDATES}) GROUP BY order_id
"""

REORDER_COUNT_DISTRIBUTIONS = f"""
WITH polynomials AS (
    SELECT order_id, list_reduce(list([1 - p, p]), lambda so_far, next: [
        pair[1] * next[1] + pair[2] * next[2]
        FOR pair IN list_zip(so_far || [0.0::DOUBLE], [0.0::DOUBLE] || so_far)
    ]) AS chances
    FROM ({SCORED_CANDIDATES}) GROUP BY order_id
)
SELECT order_id, (generate_subscripts(chances, 1) - 1)::INT AS hits,
       unnest([if(x < 1e-100, 0, x) FOR x IN chances]) AS probability
FROM polynomials
"""

PRODUCT_DEMAND = f"""{_SCORED_BASKET_CTES}
SELECT product_id, count(*) AS candidate_orders, sum(p) AS expected_orders,
       sum(p * (1 - p)) AS demand_variance, count(*) FILTER (score_rank <= k) AS basket_orders
FROM ranked JOIN decisions USING (order_id) GROUP BY product_id
"""

FREQUENCY_BASKETS = f"""{build_basket_ctes(FREQUENCY_CANDIDATES)}
SELECT order_id, products FROM baskets
"""

BASKETS_WITH_SUPPLIED_NONE = f"""{build_basket_ctes(_CANDIDATES_WITH_USER_NONE_RATE)}
SELECT order_id, p_none, products FROM baskets
"""
