"""Declared schemas of the seven raw extracts.

The export keeps many fields as text (keys, dates, decimal-comma prices); the cleaning jobs
parse them. Reading with these schemas, rather than inferring, keeps a scan to one pass and
makes a changed export fail loudly in ``raw_schema_check`` instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STRING = T.StringType()
_BIGINT = T.LongType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(8, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_CATEGORIES = _struct(
    ("product_category_id", _STRING),
    ("name", _STRING),
    ("rowguid", _STRING),
    ("modified_date", _STRING),
)

PRODUCT_SUBCATEGORIES = _struct(
    ("product_subcategory_id", _STRING),
    ("product_category_id", _STRING),
    ("name", _STRING),
    ("rowguid", _STRING),
    ("modified_date", _STRING),
)

PRODUCTS = _struct(
    ("product_id", _BIGINT),
    ("name", _STRING),
    ("product_number", _STRING),
    ("make_flag", _STRING),
    ("finished_goods_flag", _STRING),
    ("color", _STRING),
    ("safety_stock_level", _INT),
    ("reorder_point", _INT),
    ("standard_cost", _MONEY),
    ("list_price", _MONEY),
    ("size", _STRING),
    ("size_unit_measure_code", _STRING),
    ("weight_unit_measure_code", _STRING),
    ("weight", _MONEY),
    ("days_to_manufacture", _STRING),
    ("product_line", _STRING),
    ("class", _STRING),
    ("style", _STRING),
    ("product_subcategory_id", _STRING),
    ("product_model_id", _STRING),
    ("sell_start_date", _STRING),
    ("sell_end_date", _STRING),
    ("discontinued_date", _STRING),
    ("rowguid", _STRING),
    ("modified_date", _STRING),
)

PERSONS = _struct(
    ("business_entity_id", _BIGINT),
    ("person_type", _STRING),
    ("name_style", _STRING),
    ("title", _STRING),
    ("first_name", _STRING),
    ("middle_name", _STRING),
    ("last_name", _STRING),
    ("suffix", _STRING),
    ("email_promotion", _INT),
    ("additional_contact_info", _STRING),
    ("demographics", _STRING),
    ("rowguid", _STRING),
    ("modified_date", T.DateType()),
)

CUSTOMER_ACCOUNTS = _struct(
    ("customer_id", _BIGINT),
    ("person_id", _STRING),
    ("store_id", _STRING),
    ("territory_id", _INT),
    ("account_number", _STRING),
    ("rowguid", _STRING),
    ("modified_date", _STRING),
)

ORDER_HEADERS = _struct(
    ("sales_order_id", _BIGINT),
    ("revision_number", _INT),
    ("order_date", _STRING),
    ("due_date", _STRING),
    ("ship_date", _STRING),
    ("status", _INT),
    ("online_order_flag", T.BooleanType()),
    ("purchase_order_number", _STRING),
    ("customer_id", _BIGINT),
    ("territory_id", _INT),
    ("ship_method_id", _INT),
    ("comment", _STRING),
    ("modified_date", _STRING),
)

ORDER_LINES = _struct(
    ("sales_order_id", _BIGINT),
    ("sales_order_detail_id", _BIGINT),
    ("carrier_tracking_number", _STRING),
    ("order_qty", _INT),
    ("product_id", _BIGINT),
    ("special_offer_id", _INT),
    ("unit_price", _STRING),
    ("unit_price_discount", _STRING),
    ("rowguid", _STRING),
    ("modified_date", T.TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "product_categories": PRODUCT_CATEGORIES,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "products": PRODUCTS,
    "persons": PERSONS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
