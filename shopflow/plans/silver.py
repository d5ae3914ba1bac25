"""Silver layer: typed events, normalised items, item parameters and quarantine.

All builders take the raw deliveries frame (queue schema) or a frame derived
from it. Nothing here shuffles except the per-message dedup; items are
flattened with ``posexplode`` and parameters pivoted with array functions inside
the row, so item work stays in the same stage as the message it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from shopflow.functions import item_text
from shopflow.functions.columns import (
    iso_timestamp,
    md5_key,
    to_int_exact,
    to_int_rounded,
    to_money,
)
from shopflow.schemas import DISCOUNT_AMOUNT_KEYS, ITEM_FIELDS, ITEMS, MONEY_FIELDS
from shopflow.sources.queue import decode_deliveries, first_valid_delivery

try:
    from pyspark import cloudpickle

    # Ship the parser by value so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(item_text)
except (ImportError, AttributeError, ValueError):
    pass

_TEXT_RESULT = StructType([StructField("json", StringType()), StructField("truncated", BooleanType())])


@pandas_udf(_TEXT_RESULT)
def _parse_item_text(texts):
    return item_text.parse_item_text_batch(texts)


def _now(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.current_timestamp()


# ---- messages ---------------------------------------------------------------


def silver_messages(deliveries: DataFrame) -> DataFrame:
    """Valid deliveries, one per message (the earliest arrival), body fields decoded."""
    return first_valid_delivery(decode_deliveries(deliveries))


def _item_lists(fields: tuple[str, ...] | None) -> ArrayType:
    return ITEMS if fields is None else ArrayType(StructType([f for f in ITEMS.elementType.fields if f.name in fields]))


def with_items(messages: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``items`` (array of item structs, text leaves) and ``items_flagged``.

    ``fields`` names the item fields to read, by default all. The reader passes
    over the others, which saves most of its work and keeps the rows small.

    JSON arrays, and strings holding a JSON array, are read by ``from_json``: at
    once if they hold filled objects only, and else element by element.
    Text of the form ``[{k=v, ...}]`` goes through the Arrow text parser; the UDF
    is handed null for every other row so it does no work there.
    """
    text, lists = F.col("items_text"), _item_lists(fields)
    elements = F.filter(F.from_json(text, "array<string>"), lambda e: e.startswith("{") & ~e.rlike(r"^\{\s*\}$"))
    each = F.transform(elements, lambda e: F.from_json(e, lists.elementType))
    whole = F.when(~text.rlike(r"\{\s*\}"), F.from_json(text, lists))
    parsed = messages.withColumn("_json_items", F.coalesce(whole, each))
    needs_text = F.col("_json_items").isNull() & F.ltrim(F.col("items_text")).startswith("[")
    staged = parsed.withColumn("_text", _parse_item_text(F.when(needs_text, F.col("items_text"))))
    items = F.coalesce(F.col("_json_items"), F.from_json(F.col("_text.json"), lists))
    return (
        staged.withColumn("items", F.filter(items, lambda i: i.isNotNull()))
        .withColumn("items_flagged", F.coalesce(F.col("_text.truncated"), F.lit(False)))
        .drop("_json_items", "_text")
    )


def silver_events(messages: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One typed event row per message (see ``shopflow.schemas.SILVER_EVENTS``)."""
    return messages.select(
        md5_key("event:", "message_id").alias("event_id"),
        "message_id",
        F.timestamp_micros("event_timestamp_micros").alias("event_timestamp"),
        "event_timestamp_micros",
        "user_id",
        "event_name",
        "platform",
        iso_timestamp(F.col("replay_text")).alias("replay_timestamp"),
        _now(run_ts).alias("received_at"),
    )


# ---- items ------------------------------------------------------------------


def exploded_items(messages_with_items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item: message_id, item_index (1-based), ``item`` struct, plus ``keep`` columns.

    Messages without items are dropped after the explode: an inner one would test
    their number first, and parse every list once more for it.
    """
    keep = keep or []
    return messages_with_items.select(
        "message_id", *keep, "items_flagged", F.posexplode_outer("items").alias("_pos", "item")
    ).where("_pos IS NOT NULL").withColumn("item_index", (F.col("_pos") + 1).cast("int")).drop("_pos")


def normalize_items(messages: DataFrame) -> DataFrame:
    """One row per normalised item with a few identifying fields."""
    items = exploded_items(with_items(messages))
    return items.select(
        "message_id",
        "item_index",
        F.col("item.item_id").alias("item_id"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.item_list_name").alias("item_list_name"),
        F.col("item.price").alias("price_text"),
        F.when(F.col("item.item_params").isNull(), 0).otherwise(F.size("item.item_params")).cast("int").alias("param_count"),
        "items_flagged",
    )


def _value_text(p: Column) -> Column:
    v = p["value"]
    return F.coalesce(v["string_value"], v["int_value"], v["float_value"], v["double_value"])


def _int_value(p: Column) -> Column:
    return p["value"]["int_value"].try_cast("bigint")


def item_params_long(messages: DataFrame) -> DataFrame:
    """One row per item parameter with a non-null key, repeats kept."""
    items = exploded_items(with_items(messages))
    params = items.select(
        "message_id", "item_index", F.posexplode("item.item_params").alias("_pos", "p")
    ).where(F.col("p.key").isNotNull())
    return params.select(
        "message_id",
        "item_index",
        (F.col("_pos") + 1).cast("int").alias("param_position"),
        F.col("p.key").alias("param_key"),
        _value_text(F.col("p")).alias("value_text"),
        _int_value(F.col("p")).alias("int_value"),
    )


def _max_text(params: Column, keys: tuple[str, ...]) -> Column:
    chosen = F.filter(params, lambda p: p["key"].isin(*keys) & _value_text(p).isNotNull())
    return F.array_max(F.transform(chosen, _value_text))


def pivot_params(item: Column) -> dict[str, Column]:
    """The six typed parameter columns of one item, computed inside the row (no shuffle).

    Maxima are over text, so '9' beats '10'; only in_stock compares integers.
    """
    params = item["item_params"]
    in_stock = F.array_max(
        F.transform(F.filter(params, lambda p: p["key"] == "in_stock"), _int_value)
    )
    return {
        "in_stock": in_stock.try_cast("int"),
        "discounts": _max_text(params, ("discounts",)),
        "discount_amount": to_money(_max_text(params, DISCOUNT_AMOUNT_KEYS)),
        "total_price": to_money(_max_text(params, ("totalPrice",))),
        "number_of_installments": to_int_rounded(_max_text(params, ("number_of_installments",))),
        "installment_price": _max_text(params, ("installment_price",)),
    }


def item_params_pivot(messages: DataFrame) -> DataFrame:
    items = exploded_items(with_items(messages))
    pivot = pivot_params(F.col("item"))
    return items.select("message_id", "item_index", *[c.alias(n) for n, c in pivot.items()])


def typed_item_columns(item: Column, fields: list[str]) -> list[Column]:
    """The silver item columns from ``item_id`` to ``installment_price`` that the read ``fields`` give."""
    cols = []
    pivot = pivot_params(item) if "item_params" in fields else {}
    for name in [f for f in ITEM_FIELDS[:-1] if f in fields]:
        c = item[name]
        if name in MONEY_FIELDS:
            c = to_money(c)
        elif name == "quantity":
            c = F.coalesce(to_int_exact(c), F.lit(1))
        elif name == "item_list_index":
            c = to_int_exact(c)
        cols.append(c.alias(name))
    cols += [c.alias(n) for n, c in pivot.items()]
    return cols


def silver_items_from(messages_with_items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed item rows, with the columns of the item fields that were read; ``keep`` passes message-level columns through."""
    keep = keep or []
    items = exploded_items(messages_with_items, keep=keep)
    return items.select(
        md5_key("record:", "message_id", "item_index").alias("item_record_id"),
        md5_key("event:", "message_id").alias("event_id"),
        "message_id",
        "item_index",
        *typed_item_columns(F.col("item"), items.schema["item"].dataType.fieldNames()),
        *keep,
    )


def silver_items(messages: DataFrame) -> DataFrame:
    return silver_items_from(with_items(messages))


# ---- quarantine ---------------------------------------------------------------


def quarantine(deliveries: DataFrame) -> DataFrame:
    """Every delivery that fails validity, exact copies included, with its reasons."""
    return decode_deliveries(deliveries).where(~F.col("is_valid")).select(
        "message_id", "receipt_handle", "received_at", "reasons", "body"
    )


def item_texts(messages: DataFrame) -> DataFrame:
    """One row per normalised item with its own JSON text (``item_json``, repeated keys kept)
    and its parsed ``item_params``; used to inventory the fields that actually arrive."""
    as_list = F.from_json(F.col("items_text"), "array<string>")
    needs_text = as_list.isNull() & F.ltrim(F.col("items_text")).startswith("[")
    parsed = _parse_item_text(F.when(needs_text, F.col("items_text")))
    array_text = F.when(as_list.isNotNull(), F.col("items_text")).otherwise(parsed["json"])
    elements = messages.select(
        "message_id", F.explode(F.from_json(array_text, "array<string>")).alias("item_json")
    ).where(F.col("item_json").isNotNull())
    item = F.from_json("item_json", ITEMS.elementType)
    return elements.withColumn("_item", item).where(F.col("_item").isNotNull()).select(
        "message_id", "item_json", F.col("_item.item_params").alias("item_params")
    )
