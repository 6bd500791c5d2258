"""DuckDB equivalents of the parts of the modelling jobs that can be expressed in SQL."""

from basketcast.operators.features.names import MODEL_INPUTS

_SPLIT_FEATURE_VALUE = "CASE feature {} END".format(
    " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in MODEL_INPUTS)
)

# Traverse the exported ``trees`` table for each row of ``candidates``: one row per visited node.
_TREE_TRAVERSAL = f"""
WITH RECURSIVE visits AS (
    SELECT order_id, product_id, tree_number, node_id
    FROM candidates JOIN trees ON node_id = 1
    UNION ALL
    SELECT order_id, product_id, tree_number,
           2 * node_id + if(coalesce({_SPLIT_FEATURE_VALUE} <= threshold, missing_left), 0, 1)
    FROM visits JOIN trees USING (tree_number, node_id) JOIN candidates USING (order_id, product_id)
    WHERE leaf_value IS NULL
)
"""

SCORES_FROM_TREES = f"""{_TREE_TRAVERSAL}
SELECT order_id, product_id, least(greatest(sum(leaf_value), 0), 1) AS score
FROM visits JOIN trees USING (tree_number, node_id)
GROUP BY ALL
"""

ROWS_PER_NODE = f"""{_TREE_TRAVERSAL}
SELECT tree_number, node_id, count(*) AS row_count, count(*) FILTER (reordered = 1) AS positives
FROM visits JOIN candidates USING (order_id, product_id)
GROUP BY ALL
"""

ORDER_SIZE_STRATA = """
WITH sizes AS (
    SELECT order_id, count(DISTINCT product_id) FILTER (reordered = 1) AS reorders
    FROM order_headers LEFT JOIN train_lines USING (order_id)
    WHERE eval_set = 'train'
    GROUP BY order_id
), cuts AS (
    SELECT unnest(quantile_cont(reorders, [0.25, 0.5, 0.75])) AS cut FROM sizes
    EXCEPT SELECT unnest([min(reorders), max(reorders)]) FROM sizes
)
SELECT order_id, reorders, (SELECT 1 + count(*) FROM cuts WHERE cut < reorders)::INT AS stratum
FROM sizes
"""
