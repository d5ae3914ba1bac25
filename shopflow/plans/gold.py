"""Gold layer: sessionised event facts, item facts, product and user dimensions.

The event facts carry the message's items through sessionisation, so the
engagement view (item facts joined to their event) is an ``explode`` of the
sessionised events rather than a join of two large tables on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import md5_key, session_id, utc_date_text
from shopflow.operators.sessionize import sessionize
from shopflow.plans.silver import silver_items_from, with_items
from shopflow.schemas import ITEM_ATTRIBUTES


# The item fields that item facts and the product dimension are made of.
FACT_FIELDS = ("item_id", "item_name", "item_list_name", "item_list_id", "item_category", "item_brand", "price", "quantity",
               "item_list_index", "item_params")
PRODUCT_FIELDS = ("item_id", *ITEM_ATTRIBUTES)


def _now(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.current_timestamp()


def sessionized_messages(messages: DataFrame, carry_items: bool = False, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Silver messages with ``session_number`` and ``session_id`` per user.

    With ``carry_items`` the normalised ``items`` array travels with each event,
    with the item ``fields`` that are named (default: all).
    """
    cols = ["message_id", "user_id", "event_timestamp_micros", "event_name", "platform"]
    base = with_items(messages, fields) if carry_items else messages
    if carry_items:
        cols += ["items", "items_flagged"]
    s = sessionize(base.select(*cols))
    return s.withColumn("session_id", session_id("user_id", "session_number"))


def fact_event_columns(df: DataFrame, run_ts: Column | None = None) -> list[Column]:
    ts = F.timestamp_micros("event_timestamp_micros")
    return [
        md5_key("event:", "message_id").alias("event_id"),
        ts.alias("event_timestamp"),
        F.col("user_id"),
        F.col("event_name"),
        F.col("platform"),
        F.col("session_id"),
        utc_date_text(ts).alias("event_date"),
        F.hour(ts).cast("int").alias("event_hour"),
        F.col("message_id").alias("raw_message_id"),
        _now(run_ts).alias("processed_at"),
    ]


def fact_events(messages: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One row per silver event with its session id, UTC date and hour."""
    return sessionized_messages(messages).select(*fact_event_columns(None, run_ts))


def fact_item_columns(items: DataFrame) -> list[Column]:
    """The item fact columns that the silver columns of ``items`` give."""
    has_discount = F.col("discounts").isNotNull() | F.coalesce(F.col("discount_amount") > 0, F.lit(False))
    in_stock = F.when(F.col("in_stock") == 1, True).when(F.col("in_stock") == 0, False)
    position = F.coalesce("item_list_index", "item_index")
    columns = {
        "event_item_id": ("item_record_id", F.col("item_record_id")),
        **{c: (c, F.col(c)) for c in ("event_id", "item_id", "item_name", "item_list_name", "item_list_id", "item_category", "item_brand",
                                      "price", "total_price", "quantity")},
        "position_in_list": ("item_list_index", position),
        "has_discount": ("discounts", has_discount),
        "discount_amount": ("discount_amount", F.col("discount_amount")),
        "in_stock": ("in_stock", in_stock),
    }
    return [column.alias(name) for name, (source, column) in columns.items() if source in items.columns]


def fact_event_items(messages: DataFrame) -> DataFrame:
    """One row per item of each event fact.

    Every silver event is an event fact, so the existence check against the
    event facts is implied by building both from the same messages.
    """
    return fact_event_items_from(with_items(messages, FACT_FIELDS))


def fact_event_items_from(messages_with_items: DataFrame) -> DataFrame:
    items = silver_items_from(messages_with_items)
    return items.select(*fact_item_columns(items))


def engagement_rows(messages: DataFrame, run_ts: Column | None = None, fields: tuple[str, ...] = FACT_FIELDS) -> DataFrame:
    """Item facts of every event joined with their event fact (list name may be null).

    ``fields`` names the item fields to read; columns that need others are left out.

    Built by exploding the sessionised events, so no join on ``event_id`` is needed.
    Extra columns ``event_name`` and ``platform`` come along for metrics.
    """
    events = sessionized_messages(messages, carry_items=True, fields=fields)
    events = events.select(*fact_event_columns(None, run_ts), "message_id", "items", "items_flagged")
    items = silver_items_from(
        events,
        keep=["event_timestamp", "user_id", "session_id", "event_date", "event_hour", "processed_at",
              "event_name", "platform"],
    )
    return items.select(
        *fact_item_columns(items),
        "event_timestamp", "user_id", "session_id", "event_date", "event_hour",
        F.col("processed_at").alias("processed_at_fact_events"),
        "event_name", "platform",
    )


def list_items_engagement(messages: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The analysts' view: item facts that carry a list name, with their event's user, session and time."""
    return engagement_rows(messages, run_ts).where(F.col("item_list_name").isNotNull()).drop("event_name", "platform")


def dim_items(messages: DataFrame) -> DataFrame:
    """One current row per product: latest attributes, first and last appearance.

    ``max_by`` over (event time, message id, item index) aggregates map-side, so a
    popular product is combined per partition before the shuffle.
    """
    return dim_items_from(with_items(messages, PRODUCT_FIELDS))


def dim_items_from(messages_with_items: DataFrame) -> DataFrame:
    items = silver_items_from(messages_with_items, keep=["event_timestamp_micros"])
    items = items.where(F.col("item_id").isNotNull())
    order = F.struct("event_timestamp_micros", "message_id", "item_index")
    latest = F.max_by(F.struct(*ITEM_ATTRIBUTES), order)
    agg = items.groupBy("item_id").agg(
        latest.alias("_latest"),
        F.min("event_timestamp_micros").alias("_first"),
        F.max("event_timestamp_micros").alias("_last"),
    )
    return agg.select(
        md5_key("item:", "item_id").alias("item_sk"),
        "item_id",
        *[F.col(f"_latest.{a}").alias(a) for a in ITEM_ATTRIBUTES],
        F.timestamp_micros("_first").alias("first_seen_at"),
        F.timestamp_micros("_last").alias("last_seen_at"),
        F.lit(True).alias("is_current"),
    )


def dim_users(messages: DataFrame) -> DataFrame:
    """One current row per user: first and last platform and appearance, session count.

    Session numbers run 1..n per user, so the distinct session count is their maximum.
    """
    return user_totals(sessionized_messages(messages)).select(*dim_user_columns())


def user_totals(events: DataFrame) -> DataFrame:
    """What the user dimension tells of each user, from sessionised messages."""
    return events.groupBy("user_id").agg(
        F.min_by("platform", F.struct("event_timestamp_micros", "message_id")).alias("first_platform"),
        F.max_by("platform", F.struct("event_timestamp_micros", "message_id")).alias("last_platform"),
        F.min("event_timestamp_micros").alias("_first"),
        F.max("event_timestamp_micros").alias("_last"),
        F.max("session_number").alias("total_sessions"),
    )


def dim_user_columns() -> list[Column]:
    return [
        md5_key("user:", "user_id").alias("user_sk"),
        F.col("user_id"),
        F.col("first_platform"),
        F.col("last_platform"),
        F.timestamp_micros("_first").alias("first_seen_at"),
        F.timestamp_micros("_last").alias("last_seen_at"),
        F.col("total_sessions").cast("int").alias("total_sessions"),
        F.lit(True).alias("is_current"),
    ]
