"""Schemas for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AISLES = _build_schema(aisle_id=_ID, aisle=_TEXT)
DEPARTMENTS = _build_schema(department_id=_ID, department=_TEXT)
PRODUCTS = _build_schema(
    product_id=_ID, product_name=_TEXT, aisle_id=_ID, department_id=_ID
)
ORDER_HEADERS = _build_schema(
    order_id=_ID,
    user_id=_ID,
    eval_set=_TEXT,
    order_number=_INT,
    order_dow=_INT,
    order_hour_of_day=_INT,
    days_since_prior_order=_DOUBLE,
)
ORDER_LINES = _build_schema(
    order_id=_ID, product_id=_ID, add_to_cart_order=_INT, reordered=_INT
)
EXTERNAL_SCORES = _build_schema(
    order_id=_ID, product_id=_ID, score=_DOUBLE, reordered=_INT
)
CSV_RECORDS = _build_schema(record_id=_ID, file_name=_TEXT, record_text=_TEXT)
SCORES = _build_schema(order_id=_ID, product_id=_ID, score=_DOUBLE)
BASKETS = _build_schema(order_id=_ID, products=_TEXT)

TABLE_SCHEMAS = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
    "external_scores": EXTERNAL_SCORES,
    "csv_records": CSV_RECORDS,
}
