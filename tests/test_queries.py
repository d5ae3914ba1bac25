"""Jobs over the small table set, checked against DuckDB statements and against their own laws."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.plans import event_sql

NOT_FIXED = {"received_at", "processed_at"}


def _duck(small_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW queue_messages AS SELECT * FROM '{os.path.join(small_dir, 'queue_messages.parquet')}'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(event_sql.BY_QUERY))
def test_matches_event_sql(spark, small_dir, name):
    fn = getattr(jobs, f"{name}_job")
    df = fn(spark, small_dir)
    cols, expected = _duck(small_dir, event_sql.BY_QUERY[name])
    keep = [c for c in cols if c not in NOT_FIXED]
    assert [c for c in df.columns if c not in NOT_FIXED] == keep
    got = sorted(tuple(_norm(v) for v in r) for r in df.select(*keep).collect())
    idx = [cols.index(c) for c in keep]
    want = sorted(tuple(_norm(r[i]) for i in idx) for r in expected)
    assert got == want


def test_quarantine_plus_valid_is_all(spark, small_dir):
    total = jobs.deliveries(spark, small_dir).count()
    quarantined = jobs.quarantine_messages_job(spark, small_dir).count()
    accounting = {r.outcome: r.deliveries for r in jobs.delivery_accounting_job(spark, small_dir).collect()}
    assert set(accounting) == {"new_event", "duplicate", "already_loaded", "quarantined"}
    assert sum(accounting.values()) == total
    assert accounting["quarantined"] == quarantined
    assert accounting["new_event"] == jobs.incremental_events_load_job(spark, small_dir).count()


def test_list_frequency_counts_view_rows(spark, small_dir):
    view = jobs.list_items_engagement_job(spark, small_dir)
    freq = jobs.list_frequency_job(spark, small_dir).collect()
    assert sum(r.total_consultas for r in freq) == view.count()
    counts = [r.total_consultas for r in freq]
    assert counts == sorted(counts, reverse=True)
    assert spark.sql("SELECT count(*) AS n FROM master_list_items_engagement").first().n == view.count()


def test_item_facts_match_silver_items(spark, small_dir):
    silver_items = jobs.silver_items_job(spark, small_dir)
    facts = jobs.fact_event_items_job(spark, small_dir)
    assert facts.count() == silver_items.count()
    assert facts.where(F.col("has_discount").isNull()).count() == 0
    dims = jobs.dim_items_job(spark, small_dir)
    assert dims.count() == silver_items.where("item_id IS NOT NULL").select("item_id").distinct().count()


def test_streaming_gold_equals_batch(spark, small_dir):
    batch = {(r.event_id, r.session_id) for r in jobs.fact_events_job(spark, small_dir).collect()}
    stream = {(r.event_id, r.session_id) for r in jobs.streaming_gold_load_job(spark, small_dir).collect()}
    assert stream == batch


def test_stream_sessions_equal_batch_sessions(spark, small_dir):
    summary = jobs.session_summary_job(spark, small_dir)
    batch = sorted((r.user_id, r.session_start, r.events) for r in summary.collect())
    stream = sorted((r.user_id, r.session_start, r.events) for r in jobs.stream_sessions_job(spark, small_dir).collect())
    assert stream == batch


def test_layered_run_is_idempotent_and_stops_at_target(spark, small_dir):
    first = {r.table_name: r.row_count for r in jobs.layered_load_run_job(spark, small_dir).collect()}
    second = {r.table_name: r.row_count for r in jobs.layered_load_run_job(spark, small_dir).collect()}
    assert first == second
    assert first["bronze"] == jobs.deliveries(spark, small_dir).count()
    silver_only = {r.table_name for r in jobs.layered_load_run_job(spark, small_dir, "silver").collect()}
    assert silver_only == {"bronze", "silver_events", "silver_items"}


def test_export_reads_back_unchanged(spark, small_dir):
    back = jobs.parquet_snapshot_read_job(spark, small_dir)
    assert dict(back.dtypes)["event_date"] == "string"
    built = {r.event_id for r in jobs.fact_events_job(spark, small_dir).collect()}
    assert {r.event_id for r in back.collect()} == built
