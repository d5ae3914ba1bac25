"""Data-quality reports: redeliveries, delivery outcomes, unknown values, lateness, audits.

These jobs report on what the loads see without stopping them: every rule is a
count, every outcome has a row even when it is zero, and nothing is dropped to
make a number look better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow.functions.columns import seconds_between, utc_date_text
from shopflow.plans.silver import silver_items_from, silver_messages, with_items
from shopflow.schemas import EVENT_NAMES, ITEM_FIELDS, PARAM_KEYS, PLATFORMS
from shopflow.sources.queue import decode_deliveries


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Messages delivered more than once: copies, distinct receipts, arrival span, receive count."""
    receive_count = F.col("attributes").getItem("ApproximateReceiveCount")
    agg = deliveries.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("receipt_handle").alias("distinct_receipts"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(F.when(F.trim(receive_count).rlike(r"^[+-]?[0-9]+$"), F.trim(receive_count).try_cast("int")))
        .alias("max_receive_count"),
    )
    return agg.where(F.col("deliveries") > 1)


OUTCOMES = ("new_event", "duplicate", "already_loaded", "quarantined")


def delivery_outcomes(deliveries: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Each delivery with its outcome: quarantined, already_loaded, new_event or duplicate.

    ``new_event`` is the delivery the silver table keeps for its message (earliest
    arrival, then smallest receipt handle) when the message was not loaded before.
    """
    decoded = decode_deliveries(deliveries)
    loaded_ids = (
        loaded_events.where(F.col("raw_message_id").isNotNull())
        .select(F.col("raw_message_id").alias("message_id"))
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    rank = F.row_number().over(
        Window.partitionBy("message_id", "is_valid").orderBy("received_at", "receipt_handle")
    )
    ranked = decoded.select("message_id", "receipt_handle", "received_at", "is_valid").withColumn("_rank", rank)
    joined = ranked.join(loaded_ids, "message_id", "left")
    outcome = (
        F.when(~F.col("is_valid"), "quarantined")
        .when(F.coalesce(F.col("_loaded"), F.lit(False)), "already_loaded")
        .when(F.col("_rank") == 1, "new_event")
        .otherwise("duplicate")
    )
    return joined.withColumn("outcome", outcome)


def delivery_accounting(spark: SparkSession, deliveries: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Delivery counts per outcome; all four outcomes are listed, zero when empty."""
    counts = delivery_outcomes(deliveries, loaded_events).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    names = spark.createDataFrame([(o,) for o in OUTCOMES], StructType([StructField("outcome", StringType())]))
    return names.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("deliveries", F.lit(0)).cast(LongType()).alias("deliveries")
    )


def unknown_values_report(events: DataFrame) -> DataFrame:
    """Event names and platforms outside the documented values, compared exactly."""
    known_event = F.col("event_name").isin(*EVENT_NAMES)
    known_platform = F.col("platform").isin(*PLATFORMS)
    pairs = F.array_compact(F.array(
        F.when(~known_event, F.struct(F.lit("event_name").alias("field"), F.col("event_name").alias("value"))),
        F.when(~known_platform, F.struct(F.lit("platform").alias("field"), F.col("platform").alias("value"))),
    ))
    exploded = events.select("event_timestamp", F.explode(pairs).alias("_p"))
    return exploded.groupBy(F.col("_p.field").alias("field"), F.col("_p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def late_arrival_report(messages: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Per event date: events, those arriving more than the threshold after their time, worst delay.

    ``messages`` are silver messages; ``arrived_at`` is the earliest valid delivery.
    """
    ts = F.timestamp_micros("event_timestamp_micros")
    delay = seconds_between(F.col("arrived_at"), ts)
    return messages.groupBy(utc_date_text(ts).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > threshold_minutes * 60.0).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def replayed_events_report(messages: DataFrame) -> DataFrame:
    ts = F.timestamp_micros("event_timestamp_micros")
    replay = F.col("replay_text").try_cast("timestamp")
    return messages.groupBy(utc_date_text(ts).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(replay.isNotNull()).alias("replayed"),
        F.count_if(F.col("replay_text").isNotNull() & replay.isNull()).alias("bad_replay_text"),
        F.max(seconds_between(replay, ts)).alias("max_replay_delay_seconds"),
    )


def items_per_event_distribution(messages_with_items: DataFrame) -> DataFrame:
    n = F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("int")
    return messages_with_items.groupBy("event_name", n.alias("item_count")).agg(F.count(F.lit(1)).alias("events"))


def item_field_inventory(item_texts: DataFrame) -> DataFrame:
    """Item fields and parameter keys as they arrive, with item and occurrence counts.

    ``item_texts`` has one ``item_json`` text per item (repeated keys kept), and
    ``item_params`` as parsed.
    """
    field_keys = F.json_object_keys("item_json")
    param_keys = F.filter(F.transform("item_params", lambda p: p["key"]), lambda k: k.isNotNull())

    def per_item(kind: str, keys: Column) -> DataFrame:
        staged = item_texts.select(F.coalesce(keys, F.array().cast("array<string>")).alias("_k"))
        exploded = staged.select("_k", F.explode(F.array_distinct("_k")).alias("name"))
        occ = F.size(F.filter("_k", lambda k: k == F.col("name")))
        return exploded.select(F.lit(kind).alias("kind"), "name", occ.alias("_occ"))

    both = per_item("field", field_keys).unionByName(per_item("param", param_keys))
    documented = F.when(F.col("kind") == "field", F.col("name").isin(*ITEM_FIELDS)).otherwise(
        F.col("name").isin(*PARAM_KEYS)
    )
    return both.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("_occ").cast("bigint").alias("occurrences")
    ).withColumn("documented", documented)


def approx_distinct_users_per_list(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per (date, list); mergeable, so it scales to long ranges."""
    return view.groupBy("event_date", "item_list_name").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


# ---- audits over built tables ---------------------------------------------------

# Table -> (key column, required columns).
REQUIRED = {
    "silver_events": ("message_id", ("event_id", "message_id", "event_timestamp", "event_timestamp_micros",
                                     "user_id", "event_name", "platform")),
    "silver_items": ("item_record_id", ("item_record_id", "event_id")),
    "fact_events": ("event_id", ("event_id", "event_timestamp", "user_id", "event_name", "platform",
                                 "event_date", "event_hour")),
    "fact_event_items": ("event_item_id", ("event_item_id", "event_id")),
    "dim_items": ("item_id", ("item_sk", "item_id")),
    "dim_users": ("user_id", ("user_sk", "user_id")),
}


def _rule_rows(table: str, df: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    key, required = REQUIRED[table]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    aggs = {
        "unique_key": F.count(F.lit(1)) - F.count_distinct(key),
        "required_not_null": F.count_if(any_null),
        **(extra or {}),
    }
    row = df.agg(*[v.cast("bigint").alias(k) for k, v in aggs.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in aggs)
    return row.selectExpr(f"'{table}' AS table_name", f"stack({len(aggs)}, {stack}) AS (rule, violations)")


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with its violation count; zero rows are kept."""
    fe, fi = tables["fact_events"], tables["fact_event_items"]
    orphans = fi.join(fe.select("event_id"), "event_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    out = None
    for name, df in tables.items():
        extra = None
        if name == "fact_events":
            extra = {
                "known_event_name": F.count_if(~F.coalesce(F.col("event_name").isin(*EVENT_NAMES), F.lit(False))),
                "known_platform": F.count_if(~F.coalesce(F.col("platform").isin(*PLATFORMS), F.lit(False))),
            }
        part = _rule_rows(name, df, extra)
        out = part if out is None else out.unionByName(part)
    orphan_row = orphans.select(
        F.lit("fact_event_items").alias("table_name"), F.lit("item_fact_has_event").alias("rule"),
        F.col("n").cast("bigint").alias("violations"),
    )
    return out.unionByName(orphan_row)


def layer_row_counts(tables: dict[str, DataFrame], layers: dict[str, str]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layers[name]).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(view: DataFrame) -> DataFrame:
    """Type and non-null count of every column of a frame, in column order."""
    fields = view.schema.fields
    row = view.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _c{i}" for i, f in enumerate(fields)
    )
    return row.selectExpr(
        f"stack({len(fields)}, {stack}) AS (column_position, column_name, data_type, non_null)", "_total AS total_rows"
    ).select(
        F.col("column_position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"), F.col("total_rows").cast("bigint"),
    )


def load_run_log(deliveries: DataFrame) -> DataFrame:
    """What loading the queue day by day receives and inserts, with running totals.

    A batch is all deliveries of one UTC day. A message counts in the batch of its
    first valid delivery. The running totals cover one row per day.
    """
    day = F.date_format("received_at", "yyyy-MM-dd").alias("batch_date")
    received = decode_deliveries(deliveries).groupBy(day).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_if(~F.col("is_valid")).alias("quarantined"))
    messages = with_items(silver_messages(deliveries)).withColumn("batch_date", F.date_format("arrived_at", "yyyy-MM-dd"))
    events = messages.groupBy("batch_date").agg(F.count(F.lit(1)).alias("events_inserted"))
    items = silver_items_from(messages, keep=["batch_date"]).groupBy("batch_date").agg(F.count(F.lit(1)).alias("items_inserted"))
    log = received.join(events, "batch_date", "left").join(items, "batch_date", "left").na.fill(0)
    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    redelivered = F.col("messages_received") - F.col("quarantined") - F.col("events_inserted")
    totals = {"total_messages": "messages_received", "total_events": "events_inserted", "total_items": "items_inserted"}
    return log.select(
        "batch_date", F.row_number().over(Window.orderBy("batch_date")).alias("batch_number"), "messages_received", "quarantined",
        redelivered.alias("redelivered"), "events_inserted", "items_inserted",
        *[F.sum(part).over(so_far).alias(total) for total, part in totals.items()])
