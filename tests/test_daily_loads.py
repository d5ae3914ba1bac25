"""Loads that keep a log, facts or daily metrics up to date. All events here are made up for the tests."""

from decimal import Decimal

from helpers import US0, at, body, deliveries
from shopflow import jobs
from shopflow.plans import gold, incremental, metrics, quality, silver
from shopflow.schemas import QUEUE_MESSAGES

MINUTE = 60_000_000
DAY = 24 * 60


def item(item_id, list_name=None, **more):
    return {"item_id": item_id, "item_list_name": list_name, **more}


def queue(spark, events):
    """events: (message_id, minute, event name, items)."""
    return deliveries(spark, [(m, "r", body(name=name, ts=US0 + minute * MINUTE, items=items), at(minute)) for m, minute, name, items in events])


def test_purchases_are_credited_to_the_last_earlier_list(spark):
    events = [
        ("1", 0, "view_item_list", [item("A", "Deals"), item("B", "Deals")]),
        ("2", 5, "view_item", [item("A", "Search")]),
        ("3", 9, "view_item", [item("A")]),
        ("4", 10, "purchase", [item("A", "Cart", price=2, quantity=3), item("B", price=1, quantity=1), item("C", "Cart", price=5, quantity=1)]),
        ("5", 10, "view_item", [item("C", "Deals")]),  # at the time of the purchase, not before it
        ("6", 100, "purchase", [item("A", price=2, quantity=1)]),  # in the next session
    ]
    rows = gold.engagement_rows(silver.silver_messages(queue(spark, events)))
    found = {r.item_list_name: tuple(r)[1:] for r in metrics.list_purchase_attribution(rows).collect()}
    assert found == {"Search": (1, 1, 3, Decimal(6)), "Deals": (1, 1, 1, Decimal(1)), None: (2, 2, 2, Decimal(7))}


def test_subtotals_count_each_session_once(spark):
    events = [
        ("1", 0, "view_item_list", [item("A", "Deals"), item("B", "Search")]),
        ("2", 1, "view_item", [item("A", "Deals")]),
        ("3", 2, "purchase", [item("A", "Search")]),
    ]
    rows = gold.engagement_rows(silver.silver_messages(queue(spark, events)))
    found = {(r.platform, r.item_list_name): tuple(r)[3:] for r in metrics.daily_platform_list_metrics(rows).collect()}
    deals, search, both = (1, 1, 1.0, 1, 1, 1, 0, 0.0), (1, 0, 0.0, 1, 1, 0, 1, None), (2, 1, 0.5, 1, 1, 1, 1, 1.0)
    assert found == {(p, name): values for p in ("IOS", None) for name, values in (("Deals", deals), ("Search", search), (None, both))}


def test_a_refresh_writes_the_latest_days_only(spark, tmp_path):
    data, target = tmp_path / "data", str(tmp_path / "metrics")
    events = [(str(d), d * DAY, "view_item", [item("A", "Deals")]) for d in range(10)]
    queue(spark, events).write.parquet(f"{data}/queue_messages.parquet")
    first = jobs.platinum_daily_metrics_job(spark, str(data), target).collect()
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "metrics").rglob("*.parquet")}
    again = jobs.platinum_daily_metrics_job(spark, str(data), target).collect()
    assert len(first) == 40 and sorted(map(str, first)) == sorted(map(str, again))
    kept = {f.parent.name for f in (tmp_path / "metrics").rglob("*.parquet") if f in before}
    assert kept == {"event_date=2024-03-01", "event_date=2024-03-02", "event_date=2024-03-03"}


def test_a_refresh_writes_days_that_were_missed_or_changed(spark, tmp_path):
    target = str(tmp_path / "metrics")
    early = [(str(d), d * DAY, "view_item", [item("A", "Deals")]) for d in (0, 1)]
    late = [("late", 5, "view_item", [item("B", "Deals")]), *((str(d), d * DAY, "view_item", [item("A", "Deals")]) for d in (3, 30))]
    for name, events in (("first", early), ("second", early + late)):
        queue(spark, events).write.parquet(f"{tmp_path}/{name}/queue_messages.parquet")
        found = jobs.platinum_daily_metrics_job(spark, f"{tmp_path}/{name}", target).collect()
    assert sorted(map(str, found)) == sorted(map(str, jobs.platinum_daily_metrics_job(spark, f"{tmp_path}/second").collect()))


def test_run_log_takes_up_later_deliveries_of_a_logged_day(spark, tmp_path):
    rows, log = [("1", "a", body(), at(0)), ("2", "b", body(), at(5)), ("3", "c", body(), at(DAY))], f"{tmp_path}/log"
    for name, given in (("first", rows[:1]), ("second", rows)):
        deliveries(spark, given).write.parquet(f"{tmp_path}/{name}/queue_messages.parquet")
        found = jobs.load_run_log_job(spark, f"{tmp_path}/{name}", log).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, quality.load_run_log(deliveries(spark, rows)).collect()))


def test_run_log_counts_a_message_on_the_day_of_its_first_valid_delivery(spark, tmp_path):
    good = body(items=[item("A"), item("B")])
    rows = [("1", "a", "x", at(0)), ("1", "b", good, at(DAY)), ("1", "c", good, at(DAY + 1)), ("2", "d", body(), at(0)), ("2", "e", body(), at(2 * DAY))]
    log = quality.load_run_log(deliveries(spark, rows))
    wanted = [("2024-03-01", 1, 2, 1, 0, 1, 0, 2, 1, 0), ("2024-03-02", 2, 2, 0, 1, 1, 2, 4, 2, 2), ("2024-03-03", 3, 1, 0, 1, 0, 0, 5, 2, 2)]
    assert sorted(map(tuple, log.collect())) == wanted
    deliveries(spark, rows).write.parquet(f"{tmp_path}/queue_messages.parquet")
    for _ in range(2):
        assert sorted(map(tuple, jobs.load_run_log_job(spark, str(tmp_path), f"{tmp_path}/log").collect())) == wanted


def test_a_merged_batch_joins_stored_sessions_and_merges_once(spark):
    stored = gold.fact_events(silver.silver_messages(queue(spark, [("1", 0, "view_item", None), ("3", 50, "view_item", None)])))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    twice = stored.union(stored.where("raw_message_id = '1'").selectExpr("'zz' AS event_id", *stored.columns[1:]))
    batch = silver.silver_messages(queue(spark, [("2", 25, "purchase", None), ("3", 50, "view_item", None)]))
    assert stored.select("session_id").distinct().count() == 2
    merged = spark.createDataFrame(incremental.merge_into_facts(batch, twice).collect(), stored.schema)
    rows = merged.drop("processed_at").collect()
    assert sorted(r.raw_message_id for r in rows) == ["1", "2", "3"] and len({r.session_id for r in rows}) == 1
    assert sorted(incremental.merge_into_facts(batch, merged).drop("processed_at").collect()) == sorted(rows)
    assert incremental.merge_into_facts(batch.limit(0), stored.limit(0)).count() == 0
    assert quality.load_run_log(spark.createDataFrame([], QUEUE_MESSAGES)).count() == 0
