"""DuckDB SQL reference queries for the ingestion jobs."""

# Split each data line into unquoted fields, with nulls for missing values.
# The field list is null if the quoting is malformed.
_RECORDS = r"""
WITH lines AS (
    SELECT record_id, file_name, regexp_replace(record_text, '\r\z', '') AS line,
           CASE file_name
               WHEN 'orders.csv' THEN 'order_id,user_id,eval_set,order_number,order_dow,'
                                      || 'order_hour_of_day,days_since_prior_order'
               WHEN 'order_lines.csv' THEN 'order_id,product_id,add_to_cart_order,reordered'
               WHEN 'products.csv' THEN 'product_id,product_name,aisle_id,department_id'
           END AS header
    FROM csv_records
),
records AS (
    SELECT record_id, file_name, len(string_split(header, ',')) AS width,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ''), 'NA')
               FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS f
    FROM lines WHERE line NOT IN ('', header)
)"""
_INTEGER_PATTERN = "' *-?[0-9]+ *'"
_DECIMAL_PATTERN = r"' *-?[0-9]+(\.[0-9]+)? *'"


def _build_parse_query(file_name: str, condition: str, **column_types: str) -> str:
    select_exprs = []
    checks = ["len(f) = width", condition]
    for position, (name, sql_type) in enumerate(column_types.items(), 1):
        expr = field = f"f[{position}]"
        if sql_type != "VARCHAR":
            pattern = _DECIMAL_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN
            expr = f"if(regexp_full_match({field}, {pattern}), try_cast({field} AS {sql_type}), NULL)"
            checks.append(f"({field} IS NULL OR isfinite({name}))")
        select_exprs.append(f"{expr} AS {name}")
    return f"""{_RECORDS},
    typed AS (SELECT *, {", ".join(select_exprs)} FROM records WHERE file_name = '{file_name}'),
    checked AS (SELECT *, coalesce({" AND ".join(checks)}, false) AS is_valid FROM typed)
    SELECT record_id, is_valid,
           {", ".join(f"if(is_valid, {name}, NULL) AS {name}" for name in column_types)}
    FROM checked
    """


PARSED_ORDERS = _build_parse_query(
    "orders.csv",
    "list_count(f[1:4]) = 4",
    order_id="BIGINT",
    user_id="BIGINT",
    eval_set="VARCHAR",
    order_number="INT",
    order_dow="INT",
    order_hour_of_day="INT",
    days_since_prior_order="DOUBLE",
)

PARSED_LINES = _build_parse_query(
    "order_lines.csv",
    "order_id IS NOT NULL AND product_id IS NOT NULL AND reordered IN (0, 1)",
    order_id="BIGINT",
    product_id="BIGINT",
    add_to_cart_order="INT",
    reordered="INT",
)

PARSED_CATALOG = _build_parse_query(
    "products.csv",
    "list_count([product_id, aisle_id, department_id]) = 3",
    product_id="BIGINT",
    product_name="VARCHAR",
    aisle_id="BIGINT",
    department_id="BIGINT",
)

INFERRED_TYPES = f"""{_RECORDS},
fields AS (
    SELECT file_name, unnest(f) AS x, generate_subscripts(f, 1)::INT AS field_number
    FROM records WHERE len(f) = width
),
kinds AS (
    SELECT *, CASE WHEN x IS NULL THEN 'null'
                   WHEN regexp_full_match(x, {_INTEGER_PATTERN}) AND try_cast(x AS BIGINT) IS NOT NULL
                       THEN 'whole'
                   WHEN regexp_full_match(x, {_DECIMAL_PATTERN}) THEN 'decimal'
                   ELSE 'text' END AS kind
    FROM fields
)
SELECT file_name, field_number,
       count(*) FILTER (kind = 'null') AS null_count,
       count(*) FILTER (kind = 'whole') AS whole_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN text_count > 0 THEN 'string'
            WHEN decimal_count > 0 THEN 'double'
            WHEN bool_or(kind = 'whole' AND try_cast(x AS INT) IS NULL) THEN 'bigint'
            ELSE 'int' END AS inferred_type
FROM kinds GROUP BY file_name, field_number
"""

MERGED_CATALOG = f"""
WITH latest AS (
    SELECT product_id, product_name, aisle_id, department_id FROM ({PARSED_CATALOG}) WHERE is_valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY product_id)
),
merged AS (
    SELECT * FROM latest UNION ALL SELECT * FROM products ANTI JOIN latest USING (product_id)
)
SELECT m.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN m.product_name IS DISTINCT FROM p.product_name OR m.aisle_id <> p.aisle_id
                      OR m.department_id <> p.department_id THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM merged m LEFT JOIN products p ON m.product_id = p.product_id
"""

_LINES = """
WITH lines AS (
    SELECT l.*, h.eval_set, product_id IN (SELECT product_id FROM products) AS in_catalog
    FROM (SELECT 'prior' AS line_set, * FROM prior_lines
          UNION ALL SELECT 'train', * FROM train_lines) l
    LEFT JOIN order_headers h USING (order_id)
)"""

INPUT_VIOLATIONS = f"""{_LINES}
SELECT 'repeated_prior_product' AS rule_name, count(*) AS violations
    FROM (SELECT 1 FROM prior_lines GROUP BY order_id, product_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_train_product', count(*)
    FROM (SELECT 1 FROM train_lines GROUP BY order_id, product_id HAVING count(*) > 1)
UNION ALL SELECT 'orphan_line', count(*) FROM lines WHERE eval_set IS NULL
UNION ALL SELECT 'misfiled_line', count(*) FROM lines WHERE eval_set <> line_set
UNION ALL SELECT 'unknown_product', count(*) FROM lines WHERE NOT in_catalog
UNION ALL SELECT 'unknown_aisle', count(*) FROM products ANTI JOIN aisles USING (aisle_id)
UNION ALL SELECT 'unknown_department', count(*)
    FROM products ANTI JOIN departments USING (department_id)
UNION ALL SELECT 'bad_eval_set', count(*)
    FROM order_headers WHERE eval_set NOT IN ('prior', 'train', 'test')
UNION ALL SELECT 'target_count', count(*) FROM (
    SELECT 1 FROM order_headers GROUP BY user_id HAVING count(*) FILTER (eval_set <> 'prior') <> 1)
UNION ALL SELECT 'order_numbering', count(*) FROM (
    SELECT 1 FROM order_headers GROUP BY user_id
    HAVING list_sort(list(order_number::BIGINT)) <> range(1, count(*) + 1))
UNION ALL SELECT 'missing_gap', count(*)
    FROM order_headers WHERE order_number > 1 AND days_since_prior_order IS NULL
UNION ALL SELECT 'empty_order', count(*)
    FROM order_headers ANTI JOIN prior_lines USING (order_id) WHERE eval_set = 'prior'
"""

LINE_STATUS = f"""{_LINES}
SELECT line_set, order_id, product_id, add_to_cart_order, reordered,
       CASE WHEN eval_set IS NULL THEN 'no_header'
            WHEN eval_set <> line_set THEN 'wrong_set'
            WHEN NOT in_catalog THEN 'unknown_product'
            WHEN row_number() OVER (PARTITION BY line_set, order_id, product_id
                                    ORDER BY add_to_cart_order NULLS LAST, reordered) > 1
                THEN 'repeat'
            ELSE 'ok' END AS status
FROM lines
"""

ENRICHED_CATALOG = """
SELECT product_id, product_name, aisle, department
FROM products JOIN aisles USING (aisle_id) JOIN departments USING (department_id)
"""

_LABELS = """
SELECT 'aisle' AS column_name, aisle_id AS row_id, aisle AS label FROM aisles
UNION ALL SELECT 'department', department_id, department FROM departments
UNION ALL SELECT 'eval_set', order_id, eval_set FROM order_headers
UNION ALL SELECT 'product_name', product_id, product_name FROM products
"""

CATEGORY_CODES = f"""
SELECT *, if(label IS NULL, NULL,
             dense_rank() OVER (PARTITION BY column_name ORDER BY label NULLS LAST))::INT AS code
FROM ({_LABELS})
"""

CATEGORY_CODES_IN_ENGLISH_ORDER = f"""
SELECT *, if(label IS NULL, NULL, dense_rank() OVER in_order)::INT AS code
FROM ({_LABELS})
WINDOW in_order AS (PARTITION BY column_name ORDER BY label COLLATE en NULLS LAST, encode(label))
"""
