"""Jobs that add to a stored table, run twice, and the pauses between events. All events here are made up for the tests."""

import os

from helpers import US0, at, body, deliveries
from shopflow import jobs
from shopflow.plans import metrics, silver

MINUTE = 60_000_000


def test_a_second_load_appends_nothing(spark, tmp_path):
    data, target = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "events")
    first = jobs.incremental_events_load_job(spark, data, target)
    ids = [r.message_id for r in first.select("message_id").collect()]
    loaded = {r.raw_message_id for r in jobs.loaded_events(spark, data).select("raw_message_id").collect()}
    assert ids and len(ids) == len(set(ids)) and not loaded & set(ids)
    assert jobs.incremental_events_load_job(spark, data, target).count() == 0
    assert spark.read.parquet(target).count() == len(ids)

    log = str(tmp_path / "log")
    runs = [dict(map(tuple, jobs.delivery_accounting_job(spark, data, log).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]["new_event"] == len(ids)
    assert sum(runs[0].values()) == jobs.deliveries(spark, data).count()
    assert spark.read.parquet(log).count() == 8


def test_pauses_round_up_and_count_for_the_later_platform(spark):
    events = [("a", "IOS", 0), ("a", "IOS", 0), ("a", "IOS", 30 * MINUTE), ("a", "WEB", 60 * MINUTE + 1), ("a", "IOS", 300 * MINUTE), ("b", "IOS", 5)]
    rows = [(str(i), "r", body(user=user, platform=platform, ts=US0 + ts), at(0)) for i, (user, platform, ts) in enumerate(events)]
    found = metrics.session_gap_histogram(silver.silver_messages(deliveries(spark, rows))).collect()
    assert sorted(map(tuple, found)) == [("IOS", 0, 1, 1 / 3), ("IOS", 30, 1, 2 / 3), ("IOS", 240, 1, 1.0), ("WEB", 31, 1, 1.0)]
