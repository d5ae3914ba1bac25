"""Declared schemas of the input and output tables, and the documented values.

Every field is declared nullable: required columns are checked by the integrity
audit and the validity rules instead of by the writer, so that one bad delivery
never fails a whole load.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 4)
MONEY_SUM = DecimalType(22, 4)

# Session gap: a new session starts after strictly more than 30 minutes of inactivity.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000

# Documented event names and platforms; anything else passes through and is reported.
EVENT_NAMES = ("view_item_list", "view_item", "begin_checkout", "purchase")
PLATFORMS = ("IOS", "ANDROID")

# The 27 documented item fields, in payload order (item_params last).
ITEM_FIELDS = (
    "item_id", "item_name", "item_brand", "item_variant",
    "item_category", "item_category2", "item_category3", "item_category4", "item_category5",
    "price_in_usd", "price", "quantity",
    "item_revenue_in_usd", "item_revenue", "item_refund_in_usd", "item_refund",
    "coupon", "affiliation", "location_id", "item_list_id", "item_list_name", "item_list_index",
    "promotion_id", "promotion_name", "creative_name", "creative_slot",
    "item_params",
)

# Item parameter keys the item tables read, as sent (case-sensitive; 'discountt' is a real key).
PARAM_KEYS = (
    "in_stock", "discounts", "discountt", "discount", "discount_amount",
    "totalPrice", "number_of_installments", "installment_price",
)
DISCOUNT_AMOUNT_KEYS = ("discountt", "discount", "discount_amount")

MONEY_FIELDS = ("price_in_usd", "price", "item_revenue_in_usd", "item_revenue", "item_refund_in_usd", "item_refund")
ITEM_ATTRIBUTES = (
    "item_name", "item_brand",
    "item_category", "item_category2", "item_category3", "item_category4", "item_category5",
)


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def strings(*names: str) -> list[tuple[str, DataType]]:
    return [(n, StringType()) for n in names]


# ---- inputs -----------------------------------------------------------------

QUEUE_MESSAGES = struct(
    ("message_id", StringType()),
    ("receipt_handle", StringType()),
    ("body", StringType()),
    ("attributes", MapType(StringType(), StringType())),
    ("message_attributes", MapType(StringType(), struct(("StringValue", StringType()), ("DataType", StringType())))),
    ("received_at", TimestampType()),
)

LANDED_FILES = struct(
    ("path", StringType()),
    ("content", StringType()),
    ("size", LongType()),
    ("modified_at", TimestampType()),
)

# Parameter value slots are read as text so JSON numbers keep their own digits.
PARAM_VALUE = struct(*strings("string_value", "int_value", "float_value", "double_value"))
ITEM_PARAM = struct(("key", StringType()), ("value", PARAM_VALUE))
ITEM = struct(*strings(*ITEM_FIELDS[:-1]), ("item_params", ArrayType(ITEM_PARAM)))
ITEMS = ArrayType(ITEM)

# The body of a message, every leaf read as text and cast afterwards.
BODY = struct(*strings("event_timestamp", "user_id", "event_name", "platform", "items", "replay_timestamp"))

# ---- outputs ----------------------------------------------------------------

SILVER_EVENTS = struct(
    ("event_id", StringType()),
    ("message_id", StringType()),
    ("event_timestamp", TimestampType()),
    ("event_timestamp_micros", LongType()),
    *strings("user_id", "event_name", "platform"),
    ("replay_timestamp", TimestampType()),
    ("received_at", TimestampType()),
)

SILVER_ITEMS = struct(
    *strings("item_record_id", "event_id", "message_id"),
    ("item_index", IntegerType()),
    *strings("item_id", "item_name", "item_brand", "item_variant",
             "item_category", "item_category2", "item_category3", "item_category4", "item_category5"),
    ("price_in_usd", MONEY), ("price", MONEY), ("quantity", IntegerType()),
    ("item_revenue_in_usd", MONEY), ("item_revenue", MONEY), ("item_refund_in_usd", MONEY), ("item_refund", MONEY),
    *strings("coupon", "affiliation", "location_id", "item_list_id", "item_list_name"),
    ("item_list_index", IntegerType()),
    *strings("promotion_id", "promotion_name", "creative_name", "creative_slot"),
    ("in_stock", IntegerType()), ("discounts", StringType()), ("discount_amount", MONEY),
    ("total_price", MONEY), ("number_of_installments", IntegerType()), ("installment_price", StringType()),
)

FACT_EVENTS = struct(
    ("event_id", StringType()),
    ("event_timestamp", TimestampType()),
    *strings("user_id", "event_name", "platform", "session_id", "event_date"),
    ("event_hour", IntegerType()),
    ("raw_message_id", StringType()),
    ("processed_at", TimestampType()),
)

FACT_EVENT_ITEMS = struct(
    *strings("event_item_id", "event_id", "item_id", "item_name", "item_list_name", "item_list_id",
             "item_category", "item_brand"),
    ("price", MONEY), ("total_price", MONEY), ("quantity", IntegerType()), ("position_in_list", IntegerType()),
    ("has_discount", BooleanType()), ("discount_amount", MONEY), ("in_stock", BooleanType()),
)

DIM_ITEMS = struct(
    *strings("item_sk", "item_id", *ITEM_ATTRIBUTES),
    ("first_seen_at", TimestampType()), ("last_seen_at", TimestampType()), ("is_current", BooleanType()),
)

DIM_USERS = struct(
    *strings("user_sk", "user_id", "first_platform", "last_platform"),
    ("first_seen_at", TimestampType()), ("last_seen_at", TimestampType()),
    ("total_sessions", IntegerType()), ("is_current", BooleanType()),
)

LIST_ITEMS_ENGAGEMENT = struct(
    *[(f.name, f.dataType) for f in FACT_EVENT_ITEMS.fields],
    ("event_timestamp", TimestampType()),
    *strings("user_id", "session_id", "event_date"),
    ("event_hour", IntegerType()),
    ("processed_at_fact_events", TimestampType()),
)

# Table name -> (layer, schema, partition column or None, key columns).
TABLES = {
    "silver_events": ("silver", SILVER_EVENTS, "event_date", ("message_id",)),
    "silver_items": ("silver", SILVER_ITEMS, None, ("item_record_id",)),
    "fact_events": ("gold", FACT_EVENTS, "event_date", ("event_id",)),
    "fact_event_items": ("gold", FACT_EVENT_ITEMS, None, ("event_item_id",)),
    "dim_items": ("gold", DIM_ITEMS, None, ("item_id",)),
    "dim_users": ("gold", DIM_USERS, None, ("user_id",)),
}
