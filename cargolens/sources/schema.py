"""Declared schemas of the shop's order data.

Every reader applies one of these schemas instead of inferring one, so a
changed export fails loudly at read time rather than silently changing the
type of a computed column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)

# The 53 columns of the raw order-line export, in source order.
ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", T.StringType()),
    ("days_for_shipping_real", T.IntegerType()),
    ("days_for_shipment_scheduled", T.IntegerType()),
    ("benefit_per_order", _MONEY),
    ("sales_per_customer", _MONEY),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.IntegerType()),
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_fname", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_lname", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_zipcode", T.StringType()),
    ("department_id", T.LongType()),
    ("department_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_customer_id", T.LongType()),
    ("order_date", T.TimestampNTZType()),
    ("order_id", T.LongType()),
    ("order_item_cardprod_id", T.LongType()),
    ("order_item_discount", _MONEY),
    ("order_item_discount_rate", T.DoubleType()),
    ("order_item_id", T.LongType()),
    ("order_item_product_price", _MONEY),
    ("order_item_profit_ratio", T.DoubleType()),
    ("order_item_quantity", T.IntegerType()),
    ("sales", _MONEY),
    ("order_item_total", _MONEY),
    ("order_profit_per_order", _MONEY),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("order_zipcode", T.StringType()),
    ("product_card_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_description", T.StringType()),
    ("product_image", T.StringType()),
    ("product_name", T.StringType()),
    ("product_price", _MONEY),
    ("product_status", T.IntegerType()),
    ("shipping_date", T.TimestampNTZType()),
    ("shipping_mode", T.StringType()),
]

ORDER_LINE_COLUMNS: list[str] = [name for name, _ in ORDER_LINE_FIELDS]

ORDER_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_LINE_FIELDS])

# Customer fields that identify a person and must not leave the curated zone.
PERSONAL_COLUMNS: list[str] = [
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
]

LINE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("order_item_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("delivery_status", T.StringType(), True),
        T.StructField("late_delivery_risk", T.IntegerType(), True),
        T.StructField("days_for_shipping_real", T.IntegerType(), True),
        T.StructField("order_status", T.StringType(), True),
        T.StructField("order_profit_per_order", _MONEY, True),
        T.StructField("sales", _MONEY, True),
    ]
)

# Columns a correction may overwrite, in the order they appear in a change row.
CHANGEABLE_COLUMNS: list[str] = [
    "delivery_status",
    "late_delivery_risk",
    "days_for_shipping_real",
    "order_status",
    "order_profit_per_order",
    "sales",
]

SHIPMENT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_item_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("location_country", T.StringType(), True),
        T.StructField(
            "details",
            T.StructType(
                [
                    T.StructField("facility", T.StringType(), True),
                    T.StructField("note", T.StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_card_id", T.LongType(), True),
        T.StructField("product_category_id", T.LongType(), True),
        T.StructField("category_name", T.StringType(), True),
        T.StructField("department_id", T.LongType(), True),
        T.StructField("department_name", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("product_price", _MONEY, True),
        T.StructField("product_status", T.IntegerType(), True),
        T.StructField("product_description", T.StringType(), True),
        T.StructField("product_image", T.StringType(), True),
    ]
)

COUNTRY_REGION_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType(), True),
        T.StructField("order_region", T.StringType(), True),
        T.StructField("market", T.StringType(), True),
    ]
)
