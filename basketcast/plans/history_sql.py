"""DuckDB SQL reference queries for the purchase history jobs."""

ORDER_HISTORY = """
SELECT h.*, l.product_id, l.add_to_cart_order, l.reordered
FROM order_headers h JOIN prior_lines l USING (order_id)
"""

SORTED_HISTORY = (
    f"SELECT * FROM ({ORDER_HISTORY}) ORDER BY user_id, order_number, product_id"
)

PURCHASE_SEQUENCE = f"""
SELECT *, row_number() OVER (
    PARTITION BY user_id, product_id
    ORDER BY order_number, order_id, add_to_cart_order NULLS LAST, reordered
)::INT AS product_time
FROM ({ORDER_HISTORY})
"""

WRONG_REORDER_FLAGS = f"""
SELECT user_id, product_id, order_id, order_number, reordered,
       min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number
FROM ({ORDER_HISTORY})
QUALIFY reordered <> (order_number > first_order_number)::INT
"""

HISTORY_WITHOUT_LOWEST_ORDER_IDS = f"""
SELECT * FROM ({ORDER_HISTORY}) QUALIFY order_id > min(order_id) OVER (PARTITION BY user_id)
"""

PRIOR_ORDERS = "SELECT * FROM order_headers WHERE eval_set = 'prior'"

TARGET_ORDERS = """
SELECT user_id, order_id, eval_set, days_since_prior_order AS time_since_last_order
FROM order_headers WHERE eval_set <> 'prior'
"""

REORDER_LINES = f"SELECT * FROM ({ORDER_HISTORY}) WHERE reordered = 1"

NEW_PRODUCT_LINES = (
    f"SELECT * FROM ({ORDER_HISTORY}) WHERE order_number > 1 AND reordered <> 1"
)

TRAIN_LINES_WITH_USER = """
SELECT l.*, h.user_id FROM train_lines l LEFT JOIN order_headers h USING (order_id)
"""
