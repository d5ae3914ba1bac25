"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the Parquet tables it needs from ``data_dir`` (``queue_messages``,
``landed_files``, ``loaded_events``, ``user_dim_prior``, ``item_dim_prior``),
runs the builders of ``shopflow.plans`` and returns the result as a DataFrame.
Jobs that maintain a table also write it under the session's shared storage
folder (``spark.checkpoint.dir``) and return the stored copy.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.plans import appeal, gold, history, incremental, layers, metrics, models, quality, recommend, silver
from shopflow.sources import bronze
from shopflow.streaming import gold_load, pipeline
from shopflow.session import configure, new_run_dir, storage_root
from shopflow.sources.queue import read_queue_messages
from shopflow.sources.tables import in_partitions, path_exists, read_table, write_and_read, write_table


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_queue_messages(spark, table_path(data_dir, "queue_messages"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_messages(deliveries(spark, data_dir))


def session_messages(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """What sessions need of the silver messages, and the columns ``more``, stored once.

    Numbering sessions reads the messages twice; without a stored copy every body would be decoded twice.
    """
    used = messages(spark, data_dir).select("message_id", "user_id", "event_timestamp_micros", "event_name", "platform", *more)
    return write_and_read(spark, used, new_run_dir(spark, "messages"), used.schema)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    _, schema, partition_col, _ = schemas.TABLES[name]
    path = os.path.join(new_run_dir(spark, "tables"), name)
    return write_and_read(spark, df, path, schema, partition_col)


# ---- silver -------------------------------------------------------------------


def silver_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver events table."""
    events = silver.silver_events(messages(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "tables"), "silver_events")
    dated = events.withColumn("event_date", F.date_format("event_timestamp", "yyyy-MM-dd"))
    write_table(dated, path, "event_date")
    schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.SILVER_EVENTS.fields],
                            ("event_date", schemas.StringType()))
    return read_table(spark, path, schema).drop("event_date")


def silver_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "silver_items", silver.silver_items(messages(spark, data_dir)))


def normalize_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.normalize_items(messages(spark, data_dir))


def item_params_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.item_params_long(messages(spark, data_dir))


def item_params_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.item_params_pivot(messages(spark, data_dir))


# ---- gold ---------------------------------------------------------------------


def fact_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fact_events", gold.fact_events(session_messages(spark, data_dir)))


def fact_event_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fact_event_items", gold.fact_event_items(messages(spark, data_dir)))


def dim_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_items", gold.dim_items(messages(spark, data_dir)))


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_users", gold.dim_users(session_messages(spark, data_dir)))


def list_items_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement view and register it as ``master_list_items_engagement``."""
    view = gold.list_items_engagement(session_messages(spark, data_dir, "items_text"))
    view.createOrReplaceTempView("master_list_items_engagement")
    return view


# ---- shared inputs ------------------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_events(session_messages(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Item facts with their events; ``fields`` names the item fields that the caller uses (default: all of them)."""
    return gold.engagement_rows(session_messages(spark, data_dir, "items_text"), fields=fields or gold.FACT_FIELDS)


def _view(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return _rows(spark, data_dir, *fields).where("item_list_name IS NOT NULL")


# ---- metrics ------------------------------------------------------------------


def list_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which item lists engage users most: engagement-view rows per list name."""
    return metrics.list_frequency(gold.list_items_engagement(session_messages(spark, data_dir, "items_text")))


def list_impressions_job(spark, data_dir):
    return metrics.list_impressions(_view(spark, data_dir, "item_list_name", "item_id"))


def list_ctr_job(spark, data_dir):
    return metrics.list_ctr(_view(spark, data_dir, "item_list_name"))


def list_position_ctr_job(spark, data_dir):
    return metrics.list_position_ctr(_view(spark, data_dir, "item_list_name", "item_list_index"))


def list_name_variants_job(spark, data_dir):
    return metrics.list_name_variants(_view(spark, data_dir, "item_list_name"))


def top_products_per_list_job(spark, data_dir, k: int = 10):
    return metrics.top_products_per_list(_view(spark, data_dir, "item_list_name", "item_id"), k)


def product_impressions_job(spark, data_dir):
    return metrics.product_impressions(_rows(spark, data_dir))


def product_funnel_job(spark, data_dir):
    return metrics.product_funnel(_rows(spark, data_dir))


def brand_category_funnel_job(spark, data_dir):
    return metrics.brand_category_funnel(_rows(spark, data_dir, "item_brand", "item_category"))


def revenue_by_product_job(spark, data_dir):
    return metrics.revenue_by_product(_rows(spark, data_dir))


def discount_conversion_job(spark, data_dir):
    return metrics.discount_conversion(_rows(spark, data_dir))


def installment_usage_job(spark, data_dir):
    m = messages(spark, data_dir)
    items = silver.silver_items_from(silver.with_items(m), keep=["event_name"])
    return metrics.installment_usage(items)


def heavy_hitter_products_job(spark, data_dir, k: int = 50):
    return metrics.heavy_hitter_products(_rows(spark, data_dir), k)


def latest_item_attributes_job(spark, data_dir):
    m = messages(spark, data_dir)
    items = silver.silver_items_from(silver.with_items(m), keep=["event_timestamp_micros"])
    return metrics.latest_item_attributes(items)


def session_summary_job(spark, data_dir):
    return metrics.session_summary(_events(spark, data_dir))


def bounce_rate_job(spark, data_dir):
    return metrics.bounce_rate(_events(spark, data_dir))


def cart_abandonment_job(spark, data_dir):
    return metrics.cart_abandonment(_events(spark, data_dir))


def time_to_purchase_job(spark, data_dir):
    return metrics.time_to_purchase(_events(spark, data_dir))


def session_entry_lists_job(spark, data_dir):
    m = session_messages(spark, data_dir, "items_text")
    return metrics.session_entry_lists(gold.fact_events(m), gold.engagement_rows(m, fields=("item_list_name", "item_list_index")))


def funnel_step_transitions_job(spark, data_dir):
    return metrics.funnel_step_transitions(_events(spark, data_dir))


def session_gap_histogram_job(spark, data_dir):
    """Pauses between a user's events, to choose the gap that ends a session."""
    return metrics.session_gap_histogram(messages(spark, data_dir))


def user_session_counts_job(spark, data_dir):
    return metrics.user_session_counts(_events(spark, data_dir))


def approx_session_duration_quantiles_job(spark, data_dir):
    return metrics.approx_session_duration_quantiles(metrics.session_summary(_events(spark, data_dir)))


def event_summary_job(spark, data_dir):
    return metrics.event_summary(_events(spark, data_dir))


def hourly_event_counts_job(spark, data_dir):
    return metrics.hourly_event_counts(_events(spark, data_dir))


def daily_active_users_job(spark, data_dir):
    return metrics.daily_active_users(_events(spark, data_dir))


def platform_daily_mix_job(spark, data_dir):
    return metrics.platform_daily_mix(_events(spark, data_dir))


def bot_user_flags_job(spark, data_dir, max_events_per_minute: int = 30):
    return metrics.bot_user_flags(_events(spark, data_dir), max_events_per_minute)


def user_cohort_retention_job(spark, data_dir):
    return metrics.user_cohort_retention(_events(spark, data_dir))


def first_platform_per_user_job(spark, data_dir):
    return metrics.first_platform_per_user(messages(spark, data_dir))


def latest_platform_per_user_job(spark, data_dir):
    return metrics.latest_platform_per_user(messages(spark, data_dir))


def trailing_7day_metrics_job(spark, data_dir, as_of: str | None = None, target: str | None = None):
    """Seven-day metrics ending at ``as_of`` (default: the latest event date).

    They are written to ``target`` as the partition of that date; other dates' partitions stay.
    """
    target = target or os.path.join(new_run_dir(spark, "tables"), "trailing_metrics")
    events = _events(spark, data_dir)
    as_of = as_of or metrics.latest_event_date(events)
    found = metrics.trailing_window_metrics(events, _view(spark, data_dir), as_of or "1970-01-01")
    return write_and_read(spark, found if as_of else found.limit(0), target, found.schema, "window_end").where(F.col("window_end") == as_of)


def list_purchase_attribution_job(spark, data_dir):
    """Which lists sell: purchased items by the list where the shopper last met them."""
    return metrics.list_purchase_attribution(_rows(spark, data_dir))


def platinum_daily_metrics_job(spark, data_dir, target: str | None = None, refresh_days: int = 7):
    """Write the daily metrics that dashboards read, one partition a day, and return the table.

    If ``target`` holds the table already, its latest ``refresh_days`` days are
    written again, and all other days that it lacks or whose metrics have changed.
    """
    target = target or os.path.join(new_run_dir(spark, "tables"), "daily_metrics")
    daily = metrics.daily_platform_list_metrics(_rows(spark, data_dir))
    if path_exists(spark, target):
        def marks(table: DataFrame, name: str) -> DataFrame:
            return table.groupBy("event_date").agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64(*daily.columns))).alias(name))

        stored = marks(read_table(spark, target, daily.schema), "old")
        days = marks(daily, "new").join(stored, "event_date", "left").select("event_date", (~F.col("new").eqNullSafe(F.col("old"))).alias("changed")).collect()
        latest = max((day.event_date for day in days), default="1970-01-01")
        since = (date.fromisoformat(latest) - timedelta(days=refresh_days)).isoformat()
        daily = daily.where(F.col("event_date").isin([day.event_date for day in days if day.changed or day.event_date > since]))
    return write_and_read(spark, daily, target, daily.schema, "event_date")


# ---- quality ------------------------------------------------------------------


def quarantine_messages_job(spark, data_dir):
    """Write failed deliveries with their reasons to a quarantine table and return it."""
    q = silver.quarantine(deliveries(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "tables"), "quarantine")
    write_table(q, path)
    return spark.read.parquet(path).select("message_id", "receipt_handle", "received_at", "reasons", "body")


def redelivery_report_job(spark, data_dir):
    return quality.redelivery_report(deliveries(spark, data_dir))


def delivery_accounting_job(spark, data_dir, log: str | None = None):
    """Outcome counts of a batch, appended to a run log that keeps every run (default: one under the storage folder)."""
    counts = quality.delivery_accounting(spark, deliveries(spark, data_dir), loaded_events(spark, data_dir))
    log = log or os.path.join(storage_root(spark), "shopflow", "logs", "delivery_accounting")
    run_id = uuid.uuid4().hex
    write_table(counts.withColumn("run_id", F.lit(run_id)).withColumn("logged_at", F.current_timestamp()), log, mode="append")
    return spark.read.parquet(log).where(F.col("run_id") == run_id).select("outcome", "deliveries")


def load_run_log_job(spark, data_dir, log: str | None = None):
    """Append an entry to the run log for each day of deliveries that it lacks or whose counts have changed.

    Returns the latest entry of each day (default: of a new log).
    """
    log = log or os.path.join(new_run_dir(spark, "logs"), "load_runs")
    entries = quality.load_run_log(deliveries(spark, data_dir))
    stored = entries.withColumn("logged_at", F.current_timestamp()).schema

    def latest() -> DataFrame:
        # Entries of older logs have no time.
        logged_at = F.coalesce("logged_at", F.timestamp_seconds(F.lit(0)))
        last = F.max_by(F.struct(*entries.columns), logged_at).alias("last")
        return read_table(spark, log, stored).groupBy("batch_date").agg(last).select("last.*")

    write_table(entries.subtract(latest()).withColumn("logged_at", F.current_timestamp()), log, mode="append")
    return latest()


def unknown_values_report_job(spark, data_dir):
    return quality.unknown_values_report(silver.silver_events(messages(spark, data_dir)))


def late_arrival_report_job(spark, data_dir, threshold_minutes: int = 60):
    return quality.late_arrival_report(messages(spark, data_dir), threshold_minutes)


def replayed_events_report_job(spark, data_dir):
    return quality.replayed_events_report(messages(spark, data_dir))


def items_per_event_distribution_job(spark, data_dir):
    return quality.items_per_event_distribution(silver.with_items(messages(spark, data_dir)))


def item_field_inventory_job(spark, data_dir):
    return quality.item_field_inventory(silver.item_texts(messages(spark, data_dir)))


def approx_distinct_users_per_list_job(spark, data_dir):
    return quality.approx_distinct_users_per_list(_view(spark, data_dir))


def _layer_tables(spark, data_dir) -> dict[str, DataFrame]:
    """All six layer tables over one stored set of silver messages."""
    return layers.build_tables(messages(spark, data_dir))


def integrity_audit_job(spark, data_dir):
    return quality.integrity_audit(_layer_tables(spark, data_dir))


def layer_row_counts_job(spark, data_dir):
    layers = {name: spec[0] for name, spec in schemas.TABLES.items()}
    return quality.layer_row_counts(_layer_tables(spark, data_dir), layers)


def column_profile_job(spark, data_dir):
    return quality.column_profile(gold.list_items_engagement(session_messages(spark, data_dir, "items_text")))


def item_history_scd2_job(spark, data_dir):
    """Write and return the type-2 product history."""
    m = messages(spark, data_dir)
    items = silver.silver_items_from(silver.with_items(m, gold.PRODUCT_FIELDS), keep=["event_timestamp_micros"])
    path = os.path.join(new_run_dir(spark, "tables"), "item_history")
    hist = history.item_history_scd2(items)
    write_table(hist, path)
    return spark.read.schema(hist.schema).parquet(path)


# ---- incremental --------------------------------------------------------------


def loaded_events(spark, data_dir):
    configure(spark)
    return spark.read.parquet(table_path(data_dir, "loaded_events"))


def loaded_events_dedup_repair_job(spark, data_dir):
    """Rewrite the loaded event facts without double-loaded copies, as a new snapshot."""
    repaired = incremental.dedup_loaded_events(loaded_events(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "tables"), "fact_events_repaired")
    write_table(repaired, path)
    return spark.read.schema(repaired.schema).parquet(path)


def incremental_events_load_job(spark, data_dir, target: str | None = None):
    """Append the events that neither the loaded facts nor ``target`` hold to ``target``, and return those of this run.

    A second run on the same target appends nothing. By default the target is a new folder.
    """
    target = target or os.path.join(new_run_dir(spark, "tables"), "appended_events")
    new = incremental.incremental_events(messages(spark, data_dir), loaded_events(spark, data_dir))
    stored = schemas.struct(*[(f.name, f.dataType) for f in new.schema.fields], ("load_id", schemas.StringType()))
    new = new.join(read_table(spark, target, stored).select("message_id"), "message_id", "left_anti").select(*new.columns)
    load_id = uuid.uuid4().hex
    write_table(new.withColumn("load_id", F.lit(load_id)), target, mode="append")
    return read_table(spark, target, stored).where(F.col("load_id") == load_id).drop("load_id")


def sessionize_with_history_job(spark, data_dir):
    """Number the sessions of all users with new events; the stored facts are written as a new snapshot with these ids."""
    run, facts = new_run_dir(spark, "tables"), loaded_events(spark, data_dir)
    sessions = incremental.sessionize_with_history(messages(spark, data_dir), facts)
    sessions = write_and_read(spark, sessions, os.path.join(run, "sessions"), sessions.schema)
    write_table(incremental.renumbered_facts(facts, sessions), os.path.join(run, "fact_events"), "event_date")
    return sessions


def unite_event_history_job(spark, data_dir):
    """Write one event history from the loaded facts, the landed files and the queue, and its user dimension."""
    run = new_run_dir(spark, "tables")
    landed = bronze.bronze_messages(landed_files(spark, data_dir))
    united = incremental.unite_histories(loaded_events(spark, data_dir), landed, messages(spark, data_dir))
    stored = write_and_read(spark, united, os.path.join(run, "fact_events"), united.schema, "event_date")
    users = gold.user_totals(stored.withColumn("message_id", F.coalesce("raw_message_id", F.lit(""))))
    write_table(users.select(*gold.dim_user_columns()), os.path.join(run, "dim_users"))
    return stored.drop("event_timestamp_micros", "session_number")


def merge_batch_into_facts_job(spark, data_dir):
    """Load the queue into the stored event facts; written as a new snapshot with all sessions numbered anew."""
    merged = incremental.merge_into_facts(messages(spark, data_dir), loaded_events(spark, data_dir))
    return write_and_read(spark, merged, os.path.join(new_run_dir(spark, "tables"), "fact_events"), merged.schema, "event_date")


def upsert_dim_users_job(spark, data_dir):
    """Merge the batch's users into the prior user dimension; written as a new snapshot."""
    prior = spark.read.parquet(table_path(data_dir, "user_dim_prior"))
    merged = incremental.upsert_dim_users(prior, gold.dim_users(session_messages(spark, data_dir)))
    path = os.path.join(new_run_dir(spark, "tables"), "dim_users")
    write_table(merged, path)
    return spark.read.schema(merged.schema).parquet(path)


def upsert_dim_items_job(spark, data_dir):
    """Merge the batch's products into the prior product dimension; written as a new snapshot."""
    prior = spark.read.parquet(table_path(data_dir, "item_dim_prior"))
    merged = incremental.upsert_dim_items(prior, gold.dim_items(messages(spark, data_dir)))
    path = os.path.join(new_run_dir(spark, "tables"), "dim_items")
    write_table(merged, path)
    return spark.read.schema(merged.schema).parquet(path)


def scd2_merge_dim_items_job(spark, data_dir):
    """Merge the batch into the product dimension with a row for each change of attributes; written as a new snapshot."""
    prior = spark.read.parquet(table_path(data_dir, "item_dim_prior"))
    items = silver.silver_items_from(silver.with_items(messages(spark, data_dir), gold.PRODUCT_FIELDS), keep=["event_timestamp_micros"])
    merged = history.merge_item_history(prior, items)
    return write_and_read(spark, merged, os.path.join(new_run_dir(spark, "tables"), "dim_items"), merged.schema)


def sessions_since_load_job(spark, data_dir):
    prior = spark.read.parquet(table_path(data_dir, "user_dim_prior"))
    return incremental.sessions_since_load(loaded_events(spark, data_dir), prior)


# ---- bronze files -------------------------------------------------------------


def landed_files(spark, data_dir):
    """The landing zone's file inventory (path, content, size, modified_at)."""
    configure(spark)
    return in_partitions(spark.read.schema(schemas.LANDED_FILES).parquet(table_path(data_dir, "landed_files")))


def bronze_file_scan_job(spark, data_dir):
    return bronze.bronze_file_scan(landed_files(spark, data_dir))


def bronze_date_range_scan_job(spark, data_dir, start_date: str | None = None, end_date: str | None = None):
    return bronze.bronze_date_range(landed_files(spark, data_dir), start_date, end_date)


def bronze_read_stats_job(spark, data_dir):
    return bronze.bronze_read_stats(landed_files(spark, data_dir))


def silver_events_from_bronze_job(spark, data_dir):
    """Silver events from stored files; unreadable files are written to a quarantine by path."""
    files = landed_files(spark, data_dir)
    write_table(bronze.unreadable_files(files), os.path.join(new_run_dir(spark, "quarantine"), "bronze_files"))
    events = silver.silver_events(bronze.bronze_messages(files))
    return _stored_silver_events(spark, events)


def compact_bronze_job(spark, data_dir, target: str | None = None):
    """Append the files that ``target`` lacks to it, a bronze table of few large files by date, and return the table."""
    target = target or os.path.join(new_run_dir(spark, "tables"), "bronze")
    rows = bronze.compacted(landed_files(spark, data_dir))
    write_table(rows.join(read_table(spark, target, rows.schema).select("path"), "path", "left_anti"), target, "partition_date", mode="append")
    return read_table(spark, target, rows.schema)


def rebuild_from_bronze_job(spark, data_dir):
    """Write all silver and gold tables anew from the landed files; returns the item facts with their events.

    Unreadable files are listed in a quarantine table.
    """
    run, files = new_run_dir(spark, "rebuilt"), landed_files(spark, data_dir)
    write_table(bronze.unreadable_files(files), os.path.join(run, "unreadable_files"))
    tables = layers.build_tables(bronze.bronze_messages(files))
    layers.export_tables(spark, tables, run)
    events = layers.read_export(spark, run, "fact_events").select(
        "event_id", "event_timestamp", "user_id", "event_name", "platform", "session_id", "event_date")
    columns = [c for c in schemas.FACT_EVENT_ITEMS.fieldNames() if c not in ("item_list_id", "item_category", "item_brand")]
    items = layers.read_export(spark, run, "fact_event_items").select(*columns)
    return items.join(events, "event_id").select(*columns, *events.drop("event_id").columns)


def _stored_silver_events(spark, events: DataFrame) -> DataFrame:
    path = os.path.join(new_run_dir(spark, "tables"), "silver_events")
    staged, part = layers._with_partition("silver_events", events)
    write_table(staged, path, part)
    return layers.read_export(spark, os.path.dirname(path), "silver_events")


# ---- streaming ----------------------------------------------------------------


def _queue_stream(spark, data_dir, files_per_batch: int = 1000):
    configure(spark)
    return pipeline.queue_stream(spark, table_path(data_dir, "queue_messages"), max_files_per_trigger=files_per_batch)


def land_bronze_job(spark, data_dir, run: str | None = None):
    """Land the queue as a stream into bronze (partitioned by ingest date) and return the landed rows.

    ``run`` is the stream's folder; a later call with the same one lands only what has arrived since.
    """
    run = run or new_run_dir(spark, "streams")
    q = pipeline.land_bronze(_queue_stream(spark, data_dir), os.path.join(run, "bronze"), os.path.join(run, "bronze_state"))
    q.awaitTermination()
    landed = spark.read.schema(
        "message_id string, receipt_handle string, body string, body_is_json boolean, ingest_date string"
    ).parquet(os.path.join(run, "bronze"))
    return landed.select("message_id", "receipt_handle", "ingest_date", "body", "body_is_json")


def _streamed(spark, data_dir, run: str | None, tables: tuple[str, ...], files_per_batch: int) -> gold_load.GoldLoad:
    """Load what the queue has for the stream in the folder ``run``, and return its tables."""
    run = run or new_run_dir(spark, "streams")
    stream = _queue_stream(spark, data_dir, files_per_batch)
    query, load = gold_load.start_gold_load(stream, os.path.join(run, "gold"), os.path.join(run, "state"), tables)
    query.awaitTermination()
    return load


def stream_sessions_job(spark, data_dir, run: str | None = None, files_per_batch: int = 1000):
    """Sessions kept current from the queue stream; ``run`` as for ``streaming_gold_load_job``."""
    return _streamed(spark, data_dir, run, ("events",), files_per_batch).sessions(spark)


def stream_hourly_list_activity_job(spark, data_dir, run: str | None = None, files_per_batch: int = 1000):
    """Hourly impressions and clicks of each list, kept current from the queue stream."""
    return _streamed(spark, data_dir, run, ("list_hours",), files_per_batch).list_hours(spark)


def streaming_gold_load_job(spark, data_dir, run: str | None = None, files_per_batch: int = 1000):
    """Keep bronze, silver and all gold tables current from the queue stream; returns the event facts.

    ``run`` is the folder of the tables and the stream's progress. A later call with the same one
    goes on from there; without one, a new stream starts.
    """
    run = run or new_run_dir(spark, "streams")
    land_bronze_job(spark, data_dir, run)
    return _streamed(spark, data_dir, run, gold_load.GOLD, files_per_batch).fact_events(spark)


def streaming_item_facts_load_job(spark, data_dir, run: str | None = None, files_per_batch: int = 1000):
    """Keep silver items and item facts current from the queue stream; returns the item facts."""
    return _streamed(spark, data_dir, run, ("items",), files_per_batch).fact_event_items(spark)


def streaming_dimensions_load_job(spark, data_dir, run: str | None = None, files_per_batch: int = 1000):
    """Keep the product and user dimensions current from the queue stream; returns both in one table."""
    load = _streamed(spark, data_dir, run, ("events", "products"), files_per_batch)
    seen = ["first_seen_at", "last_seen_at"]
    items = load.dim_items(spark).select(F.lit("item").alias("dimension"), F.col("item_id").alias("natural_id"), F.col("item_sk").alias("surrogate_key"),
                                         F.col("item_name").alias("label"), *seen, F.lit(None).cast("int").alias("total_sessions"))
    users = load.dim_users(spark).select(F.lit("user").alias("dimension"), F.col("user_id").alias("natural_id"), F.col("user_sk").alias("surrogate_key"),
                                         F.col("last_platform").alias("label"), *seen, "total_sessions")
    return items.unionByName(users)


def stream_dedup_watermarked_job(spark, data_dir, delay: str = "2 hours"):
    run = new_run_dir(spark, "streams")
    out = os.path.join(run, "dedup")
    stream = pipeline.watermarked_dedup(_queue_stream(spark, data_dir), delay)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(run, "ck"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(out)


# ---- exports and the layered run ----------------------------------------------


def export_layer_snapshots_job(spark, data_dir):
    tables = layers.build_tables(messages(spark, data_dir))
    return layers.export_tables(spark, tables, new_run_dir(spark, "exports"))


def parquet_snapshot_read_job(spark, data_dir, table: str = "fact_events"):
    """Export the event facts, then read them back with the declared schema."""
    root = new_run_dir(spark, "exports")
    layers.export_tables(spark, {table: layers.build_tables(messages(spark, data_dir))[table]}, root).collect()
    return layers.read_export(spark, root, table)


def layered_load_run_job(spark, data_dir, target_layer: str = "gold"):
    return layers.run_layers(spark, deliveries(spark, data_dir), new_run_dir(spark, "layers"), target_layer)


# ---- models -------------------------------------------------------------------


def session_purchase_propensity_job(spark, data_dir):
    """Fit purchase propensity on training sessions, save the model, score the held-out sessions."""
    m = session_messages(spark, data_dir, "items_text")
    storage_root(spark)
    feats = models.session_features(gold.fact_events(m), gold.engagement_rows(m)).checkpoint()
    model = models.fit_propensity(feats.where(~models.is_test_session()))
    model.write().overwrite().save(os.path.join(new_run_dir(spark, "models"), "purchase_propensity"))
    return models.score_propensity(model, feats.where(models.is_test_session()))


def user_engagement_segments_job(spark, data_dir, k: int = 4):
    """Cluster users by session and funnel statistics; the fitted model is saved."""
    storage_root(spark)
    feats = models.user_features(_events(spark, data_dir)).checkpoint()
    model = models.fit_segments(feats, k)
    model.write().overwrite().save(os.path.join(new_run_dir(spark, "models"), "engagement_segments"))
    return models.assign_segments(model, feats)


def product_appeal_job(spark, data_dir):
    """Which products draw clicks by themselves, apart from the list positions they were shown in."""
    return appeal.product_appeal(_rows(spark, data_dir))


def product_recommendations_job(spark, data_dir):
    """Ten products for each shopper to see next, learnt from all but the last seven days; the fitted lists are saved."""
    seen = recommend.before_test_days(recommend.browsing(_rows(spark, data_dir, "item_id", "item_category")))
    shoppers = recommend.shopper_groups(seen)
    lists = recommend.fit(seen, shoppers, os.path.join(new_run_dir(spark, "models"), "product_recommendations"))
    return recommend.recommend(seen, shoppers, *lists)
