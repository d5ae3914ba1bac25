"""Product history, united events and tables rebuilt from files. All rows are made up for the tests."""

import datetime as dt
import hashlib
import json
import random

from pyspark.sql import functions as F

from helpers import US0, at, body, deliveries
from shopflow import jobs, schemas
from shopflow.plans import history
from shopflow.schemas import DIM_ITEMS, DIM_USERS, ITEM_ATTRIBUTES, LANDED_FILES

ITEMS = "item_id string, event_timestamp_micros long, message_id string, item_index int, " + ", ".join(f"{a} string" for a in ITEM_ATTRIBUTES)
LOADED = schemas.FACT_EVENTS


def time(minute):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute)


def micros(moment):
    return int(moment.replace(tzinfo=dt.UTC).timestamp()) * 1_000_000


def plain_merge(prior, items):
    """One product after the other: follow its rows in time and note each change of name."""
    out, products = [], {r[0] for r in items if r[0] is not None}
    for row in prior:
        if row["item_id"] not in products:
            out.append(dict(row))
    for product in products:
        own = [dict(r) for r in prior if r["item_id"] == product]
        current = sorted((r for r in own if r["is_current"]), key=lambda r: (-(micros(r["last_seen_at"]) if r["last_seen_at"] else -1), r["item_sk"]))
        head = current[0] if current else None
        since = micros(head["last_seen_at"]) if head and head["last_seen_at"] else None
        later = sorted((r for r in items if r[0] == product and (since is None or r[1] > since)), key=lambda r: r[1:4])
        last, count = head, len(own)
        if later:
            for r in own:
                r["is_current"] = False
            first = True
            for r in later:
                seen = dt.datetime.fromtimestamp(r[1] / 1e6, dt.UTC).replace(tzinfo=None)
                if last is None or any(last[a] != v for a, v in zip(ITEM_ATTRIBUTES, r[4:])) or (first and last is not head):
                    count += 1
                    key = hashlib.md5(f"item:{product}:{count}".encode()).hexdigest()
                    last = {"item_sk": key, "item_id": product, **dict(zip(ITEM_ATTRIBUTES, r[4:])), "first_seen_at": seen, "last_seen_at": seen, "is_current": False}
                    own.append(last)
                last["last_seen_at"], first = seen, False
            last["is_current"] = True
        out += own
    return out


def test_merged_product_history_equals_a_plain_walk(spark):
    rng = random.Random(2)
    rest = (None,) * (len(ITEM_ATTRIBUTES) - 1)
    items = [(rng.choice("ABCDE"), micros(time(rng.randint(0, 4000))), f"m{i}", 1, rng.choice(["x", "y", None]), *rest) for i in range(120)]
    items.append((None, micros(time(5)), "m", 1, "x", *rest))
    prior = [("1", "A", "x", *rest, time(0), time(900), True), ("2", "A", "X", *rest, time(0), time(900), False), ("3", "B", "y", *rest, None, None, True),
             ("4", "C", "q", *rest, time(0), time(9000), True), ("5", "Z", "z", *rest, time(0), time(10), True), ("6", "D", "y", *rest, time(0), time(5), False),
             ("7", "E", "x", *rest, time(0), time(7), True), ("8", "E", "y", *rest, time(0), time(7), True)]
    before = spark.createDataFrame(prior, DIM_ITEMS)
    batch = spark.createDataFrame(items, ITEMS)
    merged = history.merge_item_history(before, batch)
    found = sorted(map(str, (r.asDict() for r in merged.collect())))
    assert found == sorted(map(str, plain_merge([r.asDict() for r in before.collect()], items)))
    stored = spark.createDataFrame(merged.collect(), DIM_ITEMS)
    assert sorted(map(str, (r.asDict() for r in history.merge_item_history(stored, batch).collect()))) == found


def file(name, message, text, minute):
    return (f"bronze/2024/03/01/{name}.json", json.dumps({"message_id": message, "receipt_handle": "r", "body": json.loads(text)}), 1, at(minute))


def landed(spark, folder):
    items = [{"item_id": "A", "item_list_name": "Deals"}, {"item_id": "B"}]
    files = [file("a", "m1", body(items=items), 0), file("b", "m1", body(user="late", items=[]), 9), file("c", "m2", body(ts=US0 + 60_000_000), 1),
             ("bronze/manual/x.json", '{"message_id": 5}', 1, at(2)), ("bronze/2024/99/01/y.json", "{", 1, at(3)), ("z.json", "", 0, at(4))]
    spark.createDataFrame(files, LANDED_FILES).write.parquet(f"{folder}/landed_files.parquet")
    return files


def test_tables_are_rebuilt_from_files(spark, tmp_path):
    landed(spark, tmp_path)
    rows = jobs.rebuild_from_bronze_job(spark, str(tmp_path)).collect()
    assert sorted((r.item_id, r.item_list_name, r.user_id, r.event_date) for r in rows) == [("A", "Deals", "u1", "2024-03-01"), ("B", None, "u1", "2024-03-01")]


def test_compacted_files_can_be_restored_and_are_added_once(spark, tmp_path):
    files, target = landed(spark, tmp_path), f"{tmp_path}/bronze"
    for _ in range(2):
        rows = {r.path: r for r in jobs.compact_bronze_job(spark, str(tmp_path), target).collect()}
        assert len(rows) == jobs.compact_bronze_job(spark, str(tmp_path), target).count() == len(files)
        assert all(rows[path].content == content and rows[path].modified_at == moment for path, content, _, moment in files)
    found = {path.split("/")[-1]: (r.partition_date, r.message_id, r.readable) for path, r in rows.items()}
    assert found == {"a.json": ("2024-03-01", "m1", True), "b.json": ("2024-03-01", "m1", True), "c.json": ("2024-03-01", "m2", True),
                     "x.json": (None, None, True), "y.json": (None, None, False), "z.json": (None, None, False)}


def loaded(spark, folder):
    rows = [("e1", time(600), "u1", "view_item", "IOS", "old", "2024-03-01", 10, "m2", time(700)), ("e2", time(600), "u1", "view_item", "IOS", "old", "2024-03-01", 10, "m2", time(800)),
            ("e3", time(640), "u1", "purchase", "IOS", "old", "2024-03-01", 10, None, time(700)), ("e4", time(0), "u9", "view_item", "IOS", "old", "2024-03-01", 0, "m9", time(700))]
    spark.createDataFrame(rows, LOADED).write.parquet(f"{folder}/loaded_events.parquet")


def session(user, number):
    return hashlib.md5(f"{user}_{number}".encode()).hexdigest()[:16]


def test_united_history_counts_each_message_once(spark, tmp_path):
    landed(spark, tmp_path)
    loaded(spark, tmp_path)
    rows = [("m1", "r", body(user="other"), at(0)), ("m3", "r", body(ts=US0 + 35 * 60_000_000), at(0)), ("m4", "r", body(ts=US0 + 100 * 60_000_000), at(0))]
    deliveries(spark, rows).write.parquet(f"{tmp_path}/queue_messages.parquet")
    found = jobs.unite_event_history_job(spark, str(tmp_path)).collect()
    first, second = session("u1", 1), session("u1", 2)
    assert sorted((r.source, r.raw_message_id or "", r.session_id) for r in found) == [
        ("landed", "m1", first), ("loaded", "", second), ("loaded", "m2", first), ("loaded", "m9", session("u9", 1)),
        ("queue", "m3", second), ("queue", "m4", session("u1", 3))]
    sessions = jobs.sessionize_with_history_job(spark, str(tmp_path)).collect()
    assert sorted((r.message_id, r.session_number, r.is_new) for r in sessions) == [("m1", 1, True), ("m2", 1, False), ("m3", 2, True), ("m4", 3, True)]


def test_users_and_products_are_merged_into_what_is_stored(spark, tmp_path):
    deliveries(spark, [("m1", "r", body(platform="ANDROID", items=[{"item_id": "A", "item_name": "new"}, {"item_id": "B"}]), at(0)),
                       ("m2", "r", body(user="u2"), at(0))]).write.parquet(f"{tmp_path}/queue_messages.parquet")
    users = [("k1", "u1", None, "IOS", time(0), time(5), 3, True), ("k0", "u1", "IOS", "IOS", time(0), time(1), 9, True), ("k3", "u3", "IOS", "IOS", time(0), time(1), 2, False)]
    spark.createDataFrame(users, DIM_USERS).write.parquet(f"{tmp_path}/user_dim_prior.parquet")
    found = {r.user_sk: r for r in jobs.upsert_dim_users_job(spark, str(tmp_path)).collect()}
    assert len(found) == 4 and (found["k1"].first_platform, found["k1"].last_platform, found["k1"].total_sessions) == ("ANDROID", "ANDROID", 4)
    assert found["k1"].last_seen_at == time(600) and not found["k0"].is_current and found["k3"].total_sessions == 2

    rest = (None,) * (len(ITEM_ATTRIBUTES) - 1)
    prior = [("p1", "A", "old", *rest, time(0), time(1), True), ("p2", "A", "OLD", *rest, time(0), time(1), False)]
    spark.createDataFrame(prior, DIM_ITEMS).write.parquet(f"{tmp_path}/item_dim_prior.parquet")
    found = {(r.item_id, r.item_name): r.last_seen_at for r in jobs.upsert_dim_items_job(spark, str(tmp_path)).collect()}
    assert found == {("A", "old"): time(600), ("A", "OLD"): time(1), ("B", None): time(600)}

    loaded(spark, tmp_path)
    later = spark.read.parquet(f"{tmp_path}/loaded_events.parquet").where(F.col("processed_at") > time(5)).count()
    assert later == 4
    assert {r.user_sk: r.new_sessions for r in jobs.sessions_since_load_job(spark, str(tmp_path)).collect()} == {"k0": 1, "k1": 1}


def test_trailing_metrics_keep_other_dates(spark, tmp_path):
    items = [{"item_id": "A", "item_list_name": "Deals"}]
    day = 24 * 3600 * 1_000_000
    deliveries(spark, [("m1", "r", body(name="view_item_list", items=items), at(0)), ("m2", "r", body(ts=US0 + 8 * day, items=items), at(0))]).write.parquet(f"{tmp_path}/queue_messages.parquet")
    target = f"{tmp_path}/metrics"
    assert {(r.item_list_name, r.impressions, r.clicks) for r in jobs.trailing_7day_metrics_job(spark, str(tmp_path), "2024-03-02", target).collect()} == {("Deals", 1, 0), (None, 1, 0)}
    assert {(r.item_list_name, r.impressions, r.clicks) for r in jobs.trailing_7day_metrics_job(spark, str(tmp_path), None, target).collect()} == {("Deals", 0, 1), (None, 0, 1)}
    assert spark.read.parquet(target).count() == 4
