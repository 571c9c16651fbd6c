"""Declared schemas of every table the engine reads or writes.

Money is ``decimal(12,2)``; unit prices are ``decimal(18,4)``.  Nothing is
inferred: JSON values are decoded against these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
UNIT_PRICE = T.DecimalType(18, 4)
REVENUE = T.DecimalType(22, 2)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# One line of a basket, as the tills send it.
BASKET_LINE = _fields(
    ("upc", T.StringType()),
    ("description", T.StringType()),
    ("price", MONEY),
    ("quantity", T.LongType()),
)

SHOPPING_LIST = T.ArrayType(BASKET_LINE)

# A basket message value.  ``date`` stays text here; it is parsed afterwards so
# that an unparseable date does not make the whole message corrupt.
BASKET_VALUE = _fields(
    ("txn_id", T.StringType()),
    ("date", T.StringType()),
    ("client_id", T.StringType()),
    ("shopping_list", SHOPPING_LIST),
    ("total_cost", MONEY),
    ("_corrupt_record", T.StringType()),
)

# A warehouse delivery or store reorder request message value.
ORDER_VALUE = _fields(
    ("order_id", T.StringType()),
    ("retail_id", T.StringType()),
    ("upc", T.StringType()),
    ("quantity", T.LongType()),
    ("_corrupt_record", T.StringType()),
)

# The columns a Kafka source delivers.
MESSAGE = _fields(
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("timestamp", T.TimestampType()),
)

TRANSACTION = _fields(
    ("txn_id", T.StringType()),
    ("retail_id", T.StringType()),
    ("city", T.StringType()),
    ("arrival", T.TimestampType()),
    ("date", T.TimestampType()),
    ("client_id", T.StringType()),
    ("total_cost", MONEY),
    ("shopping_list", SHOPPING_LIST),
)

CAPTURE = _fields(
    ("capture_id", T.LongType()),
    ("file_name", T.StringType()),
    ("entry_index", T.IntegerType()),
    ("request_url", T.StringType()),
    ("status", T.IntegerType()),
    ("mime_type", T.StringType()),
    ("captured_at", T.TimestampType()),
    ("content_text", T.StringType()),
)

# A catalog API response body; only the fields the catalog needs.
CAPTURE_ENTITY = _fields(
    ("id", T.LongType()),
    ("description", T.StringType()),
    ("label", T.StringType()),
    ("price", MONEY),
    ("unitValue", T.StringType()),
    ("unitText", T.StringType()),
)

CAPTURE_BODY = _fields(
    ("entities", T.ArrayType(CAPTURE_ENTITY)),
    ("_corrupt_record", T.StringType()),
)

STORE_PAGE = _fields(
    ("page_id", T.LongType()),
    ("path", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("html", T.StringType()),
)

PRODUCT = _fields(
    ("product_id", T.LongType()),
    ("upc", T.StringType()),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("price", MONEY),
    ("qty", T.StringType()),
    ("price_per_kg", UNIT_PRICE),
)

CATEGORY_BAND = _fields(
    ("category", T.StringType()),
    ("min_qty", T.IntegerType()),
    ("max_qty", T.IntegerType()),
)

STORE = _fields(
    ("retail_id", T.StringType()),
    ("city", T.StringType()),
    ("name", T.StringType()),
    ("address", T.StringType()),
    ("phone", T.StringType()),
)

SHOPPER = _fields(
    ("client_id", T.StringType()),
    ("name", T.StringType()),
    ("surname", T.StringType()),
    ("loyalty_card", T.StringType()),
)

CUSTOMER = _fields(
    ("client_id", T.StringType()),
    ("name", T.StringType()),
    ("surname", T.StringType()),
    ("loyalty_card", T.BooleanType()),
)

PRODUCT_COLUMNS = ["upc", "description", "category", "price", "qty", "price_per_kg"]
POLICY_COLUMNS = ["stock_level", "reorder_quantity", "rop", "in_restock", "lead_time"]

STOCK = _fields(
    ("retail_id", T.StringType()),
    ("upc", T.StringType()),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("price", MONEY),
    ("qty", T.StringType()),
    ("price_per_kg", UNIT_PRICE),
    ("stock_level", T.LongType()),
    ("reorder_quantity", T.LongType()),
    ("rop", T.DoubleType()),
    ("in_restock", T.BooleanType()),
    ("lead_time", T.IntegerType()),
)

WAREHOUSE_STOCK = T.StructType([f for f in STOCK.fields if f.name != "retail_id"])

ORDER = _fields(
    ("order_id", T.StringType()),
    ("retail_id", T.StringType()),
    ("upc", T.StringType()),
    ("quantity", T.LongType()),
)

STATS = _fields(
    ("run_at", T.TimestampType()),
    ("trial_number", T.StringType()),
    ("top_client_id", T.StringType()),
    ("top_client_total", MONEY),
    ("best_seller_upc", T.StringType()),
    ("best_seller_units", T.LongType()),
    ("top_revenue_upc", T.StringType()),
    ("top_revenue", REVENUE),
)
