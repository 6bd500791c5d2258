"""Feature table column names and the subset used as model inputs."""

CANDIDATE_KEYS = ["order_id", "product_id"]
ID_COLUMNS = (*CANDIDATE_KEYS, "user_id", "eval_set")
LABEL = "reordered"

PRODUCT_FEATURES = (
    "prod_orders",
    "prod_distinct_user",
    "prod_distinct_ord",
    "prod_add_to_cart",
    "prod_mean_dow",
    "prod_mean_hour",
    "prod_mean_order",
    "prod_recent_order",
    "prod_reorder_probability",
    "prod_reorder_times",
    "prod_reorder_ratio",
    "prod_reorder_quotient",
)

PROFILE_FEATURES = (
    "user_orders",
    "user_period",
    "user_mean_days_since_prior",
    "user_mean_order",
    "user_mean_dow",
    "user_mean_hour",
    "user_total_products",
    "user_distinct_prod",
    "user_reorder_ratio",
    "user_add_to_cart",
    "user_distinct_products",
    "user_order_sum",
    "user_average_basket",
    "time_since_last_order",
)

RATE_FEATURES = (
    "first_orders",
    "up_order_rate",
    "up_orders_since_last_order",
    "up_order_rate_since_first_order",
    "recent_ratio",
    "prod_user_recent",
    "user_prod_recent_quotient",
    "user_product_priority",
)

# All 47 features, in feature table column order.
FEATURES = (
    "up_orders",
    "up_first_order",
    "up_last_order",
    "up_average_cart_position",
    "prod_user_mean_days_since_prior",
    *PRODUCT_FEATURES,
    *PROFILE_FEATURES,
    *RATE_FEATURES,
    "aisle_users",
    "aisle_ordercnt",
    "aisle_reorder_ratio",
    "dept_users",
    "dept_ordercnt",
    "dept_reorder_ratio",
    "user_fav_aisle",
    "user_fav_dept",
)

# The 19 analysis-only features excluded from the model: raw volumes, ids and times.
DESCRIPTIVE_FEATURES = (
    "prod_orders",
    "prod_distinct_user",
    "prod_distinct_ord",
    "prod_mean_dow",
    "prod_mean_hour",
    "prod_mean_order",
    "prod_recent_order",
    "user_mean_order",
    "user_mean_dow",
    "user_mean_hour",
    "user_total_products",
    "user_distinct_prod",
    "user_distinct_products",
    "aisle_users",
    "aisle_ordercnt",
    "dept_users",
    "dept_ordercnt",
    "user_fav_aisle",
    "user_fav_dept",
)

MODEL_INPUTS = tuple(name for name in FEATURES if name not in DESCRIPTIVE_FEATURES)

# Model inputs of uncertain predictive value, dropped in the ablation study.
ABLATION_INPUTS = ("prod_user_recent", "time_since_last_order", "user_period")
