"""Streams that are fed in any order, stopped and started again equal the batch tables. All events are made up."""

import json
import random

from helpers import US0, at, body, deliveries
from shopflow import jobs

MINUTE = 60_000_000


def queue(seed: int) -> list[tuple]:
    """Deliveries of some users; some messages come again, and a few earlier deliveries hold another user or other items."""
    rng, rows = random.Random(seed), []

    def event(user: str, minute: int, products: list[str]) -> str:
        items = [{"item_id": p, "item_name": f"{p}-{minute % 3}", "item_list_name": rng.choice(["Deals", "New"])} for p in products]
        return body(user, rng.choice(["view_item_list", "view_item"]), rng.choice(["IOS", "ANDROID"]), US0 + minute * MINUTE, items=items)

    for n in range(60):
        text = event(f"u{rng.randint(1, 5)}", rng.randint(0, 600), rng.sample("ABCDE", rng.randint(0, 3)))
        rows.append((f"m{n}", f"r{n}", text, at(n)))
        if n % 4 == 0:
            rows.append((f"m{n}", f"again{n}", event("u1", 5, ["A"]), at(n + 70)))
        if n % 9 == 0:
            rows.append((f"m{n}", f"early{n}", event(f"u{rng.randint(5, 7)}", rng.randint(0, 600), rng.choice([[], ["F"], ["A", "B"]])), at(n - 70)))
        if n % 11 == 0:
            rows.append((f"m{n}", f"bad{n}", "{", at(n - 90)))
    rows += rows[:6]
    rng.shuffle(rows)
    return rows


def table(df, *without):
    return sorted(json.dumps(row.asDict(recursive=True), default=str, sort_keys=True) for row in df.drop(*without).collect())


def test_streamed_tables_equal_the_batch_tables(spark, tmp_path):
    rows, path, run = queue(1), f"{tmp_path}/queue_messages.parquet", f"{tmp_path}/run"
    parts = [rows[i::3] for i in range(3)]
    for part in parts[:2]:
        deliveries(spark, part).coalesce(1).write.mode("append").parquet(path)
    jobs.streaming_gold_load_job(spark, str(tmp_path), run, files_per_batch=1)
    for part in parts[2:]:
        deliveries(spark, part).coalesce(1).write.mode("append").parquet(path)
    found = jobs.streaming_gold_load_job(spark, str(tmp_path), run, files_per_batch=1)
    assert table(found, "processed_at") == table(jobs.fact_events_job(spark, str(tmp_path)), "processed_at")

    load = jobs.gold_load.GoldLoad(f"{run}/gold")
    assert table(load.fact_event_items(spark)) == table(jobs.fact_event_items_job(spark, str(tmp_path)))
    assert table(load.silver_items(spark)) == table(jobs.silver_items_job(spark, str(tmp_path)))
    assert table(load.silver_events(spark), "received_at") == table(jobs.silver_events_job(spark, str(tmp_path)), "received_at")
    assert table(load.dim_users(spark)) == table(jobs.dim_users_job(spark, str(tmp_path)))
    assert table(load.dim_items(spark)) == table(jobs.dim_items_job(spark, str(tmp_path)))
    assert jobs.land_bronze_job(spark, str(tmp_path), run).count() == len(rows)


def test_list_hours_and_sessions_of_a_stream(spark, tmp_path):
    rows, path = queue(3), f"{tmp_path}/queue_messages.parquet"
    for i in range(3):
        deliveries(spark, rows[i::3]).coalesce(1).write.mode("append").parquet(path)
    view = jobs.list_items_engagement_job(spark, str(tmp_path))
    hours = jobs.stream_hourly_list_activity_job(spark, str(tmp_path), files_per_batch=1).collect()
    found = {(r.window_start.strftime("%Y-%m-%d %H"), r.item_list_name): (r.impressions, r.clicks) for r in hours}
    events = {r.event_id: r.event_name for r in jobs.fact_events_job(spark, str(tmp_path)).collect()}
    expected = {}
    for r in view.collect():
        counts = expected.setdefault((r.event_timestamp.strftime("%Y-%m-%d %H"), r.item_list_name), [0, 0])
        counts[events[r.event_id] == "view_item"] += 1
    assert found == {key: tuple(counts) for key, counts in expected.items()}
    sessions = jobs.stream_sessions_job(spark, str(tmp_path), files_per_batch=1).collect()
    summary = jobs.session_summary_job(spark, str(tmp_path)).collect()
    assert sorted((r.user_id, r.session_start, r.events) for r in sessions) == sorted((r.user_id, r.session_start, r.events) for r in summary)
