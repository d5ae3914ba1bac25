"""Sessionisation and the chunked run operators against brute-force Python versions."""

import hashlib
import random

from helpers import US0, at, body, deliveries
from pyspark.sql import functions as F

from shopflow.operators.runs import number_runs, time_chunk, with_next
from shopflow.operators.sessionize import sessionize
from shopflow.plans import gold, silver

GAP = 30 * 60 * 1_000_000


def brute_sessions(rows):
    out, last = {}, {}
    number = {}
    for user, ts, mid in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if user not in last or ts - last[user] > GAP:
            number[user] = number.get(user, 0) + 1
        last[user] = ts
        out[mid] = number[user]
    return out


def test_gap_boundary_and_ids(spark):
    df = deliveries(spark, [
        ("a", "r", body(ts=US0), at(0)),
        ("b", "r", body(ts=US0 + GAP), at(0)),
        ("c", "r", body(ts=US0 + 2 * GAP + 1), at(0)),
    ])
    facts = {r.raw_message_id: r.session_id for r in gold.fact_events(silver.silver_messages(df)).collect()}
    assert facts == {"a": "bbdd57fdf531e59d", "b": "bbdd57fdf531e59d", "c": "5f6550f434af372a"}
    assert hashlib.md5(b"u1_1").hexdigest()[:16] == "bbdd57fdf531e59d"


def test_platform_and_midnight_do_not_split(spark):
    late = 1709337000000000  # 2024-03-01T23:50:00Z
    df = deliveries(spark, [
        ("a", "r", body(ts=late, platform="IOS"), at(0)),
        ("b", "r", body(ts=late + 20 * 60 * 1_000_000, platform="ANDROID"), at(0)),
    ])
    facts = gold.fact_events(silver.silver_messages(df)).collect()
    assert len({r.session_id for r in facts}) == 1
    dims = gold.dim_users(silver.silver_messages(df)).collect()[0]
    assert (dims.first_platform, dims.last_platform, dims.total_sessions) == ("IOS", "ANDROID", 1)


def test_random_users_match_brute_force_for_any_chunk(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        user = "hot" if i % 3 == 0 else f"u{rnd.randint(0, 9)}"
        ts = US0 + rnd.randint(0, 3 * 24 * 3600) * 1_000_000 + rnd.choice([0, 1, GAP])
        rows.append((user, ts, f"m{i:04d}"))
    df = spark.createDataFrame(rows, "user_id string, event_timestamp_micros long, message_id string")
    expected = brute_sessions(rows)
    for chunk in (60 * 1_000_000, 3600 * 1_000_000, 10 ** 12):
        got = {r.message_id: r.session_number for r in sessionize(df, chunk_micros=chunk).collect()}
        assert got == expected


def test_number_runs_and_next_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [("k" if i % 2 else f"k{i % 5}", US0 + i * 7_000_000_000, rnd.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, t long, v string")
    runs = number_runs(df, ["key"], ["t"], ["v"], lambda p, c: ~p["v"].eqNullSafe(c["v"]),
                       time_chunk("t", 3600 * 1_000_000), "run")
    nxt = with_next(df, ["key"], ["t"], "v", time_chunk("t", 3600 * 1_000_000), "nv")
    got_runs = {(r.key, r.t): r.run for r in runs.collect()}
    got_next = {(r.key, r.t): r.nv for r in nxt.collect()}
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        run = 0
        for i, (t, v) in enumerate(seq):
            if i == 0 or seq[i - 1][1] != v:
                run += 1
            assert got_runs[(k, t)] == run
            assert got_next[(k, t)] == (seq[i + 1][1] if i + 1 < len(seq) else None)
    assert df.where(F.col("key").isNull()).count() == 0
