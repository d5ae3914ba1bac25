"""Incremental loads against tables an earlier load left behind.

Tables are Parquet, which has no ``UPDATE`` or ``MERGE``: every merge here is a
set of joins that produces the complete next snapshot, which callers write to a
new folder rather than over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import session_id
from shopflow.operators.dedup import with_copy_count
from shopflow.operators.sessionize import sessionize
from shopflow.plans.gold import fact_event_columns, fact_events
from shopflow.plans.silver import silver_events


def loaded_message_ids(loaded_events: DataFrame) -> DataFrame:
    """Distinct non-null source message ids of the loaded event facts."""
    return (
        loaded_events.where(F.col("raw_message_id").isNotNull())
        .select(F.col("raw_message_id").alias("message_id"))
        .distinct()
    )


def dedup_loaded_events(loaded_events: DataFrame) -> DataFrame:
    """One row per source message (earliest load, then smallest event id); null ids kept as they are.

    ``removed_copies`` counts the dropped rows of the same message.
    """
    keyed = loaded_events.where(F.col("raw_message_id").isNotNull())
    kept = with_copy_count(
        keyed, ["raw_message_id"], [F.col("processed_at").asc_nulls_last(), F.col("event_id").asc()], "removed_copies"
    )
    unkeyed = loaded_events.where(F.col("raw_message_id").isNull()).withColumn("removed_copies", F.lit(0))
    return kept.unionByName(unkeyed).withColumn("removed_copies", F.col("removed_copies").cast("bigint"))


def new_messages(messages: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Silver messages of a batch whose id no loaded event fact carries."""
    return messages.join(loaded_message_ids(loaded_events), "message_id", "left_anti")


def incremental_events(messages: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Silver event rows to append: rerunning after appending them yields nothing."""
    return silver_events(new_messages(messages, loaded_events))


def sessionize_with_history(messages: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Sessionise each touched user's loaded history together with the new events.

    History keeps one row per source message (earliest load, then smallest
    event id). Only users with new events are read back and renumbered; a late
    event that bridges two stored sessions merges them.
    """
    history = (
        with_copy_count(
            loaded_events.where(F.col("raw_message_id").isNotNull()),
            ["raw_message_id"],
            [F.col("processed_at").asc_nulls_last(), F.col("event_id").asc()],
            "_copies",
        )
        .select(
            F.col("raw_message_id").alias("message_id"),
            "user_id",
            F.unix_micros("event_timestamp").alias("event_timestamp_micros"),
            F.lit(False).alias("is_new"),
        )
    )
    fresh = new_messages(messages, loaded_events).select(
        "message_id", "user_id", "event_timestamp_micros", F.lit(True).alias("is_new")
    )
    touched = fresh.select("user_id").distinct()
    union = history.join(touched, "user_id", "left_semi").unionByName(fresh)
    s = sessionize(union)
    return s.select(
        "message_id",
        "user_id",
        F.timestamp_micros("event_timestamp_micros").alias("event_timestamp"),
        "session_number",
        session_id("user_id", "session_number").alias("session_id"),
        "is_new",
    )


def renumbered_facts(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stored event facts with the session ids of ``sessions``, where that has their message."""
    ids = sessions.select(F.col("message_id").alias("raw_message_id"), F.col("session_id").alias("_new"))
    joined = facts.join(ids, "raw_message_id", "left")
    return joined.withColumn("session_id", F.coalesce("_new", "session_id")).select(*facts.columns)


def unite_histories(loaded_events: DataFrame, landed: DataFrame, queue: DataFrame) -> DataFrame:
    """One event history of an older loader's facts and the silver messages of its files and of the queue.

    A message counts once, from the first source that has it; loaded rows without
    a message id all stay. Adds ``source``, and ``session_number`` over all of a
    user's events.
    """
    columns = [*loaded_events.drop("processed_at").columns, "source"]
    union = dedup_loaded_events(loaded_events).withColumn("source", F.lit("loaded")).select(*columns)
    for source, messages in (("landed", landed), ("queue", queue)):
        unseen = messages.join(loaded_message_ids(union), "message_id", "left_anti").withColumn("session_id", F.lit(None).cast("string"))
        union = union.unionByName(unseen.select(*fact_event_columns(None)).withColumn("source", F.lit(source)).select(*columns))
    timed = union.withColumn("event_timestamp_micros", F.unix_micros("event_timestamp"))
    numbered = sessionize(timed, tiebreak_col="event_id")
    return numbered.withColumn("session_id", session_id("user_id", "session_number")).select(*columns, "event_timestamp_micros", "session_number")


def merge_into_facts(messages: DataFrame, facts: DataFrame) -> DataFrame:
    """The event facts after loading a batch: double loads dropped, unseen messages added, sessions numbered anew.

    Stored rows keep all but their session id, which follows from the user's old
    and new events together; rows without a user or time have none. Merging the
    same batch into the result changes nothing.
    """
    stored = dedup_loaded_events(facts).select(*facts.columns)
    added = fact_events(new_messages(messages, facts)).select(*facts.columns)
    union = stored.unionByName(added).withColumn("_micros", F.unix_micros("event_timestamp"))
    known = F.col("user_id").isNotNull() & F.col("_micros").isNotNull()
    numbered = sessionize(union.where(known), ts_col="_micros", tiebreak_col="event_id")
    numbered = numbered.withColumn("session_id", session_id("user_id", "session_number"))
    rest = union.where(~known).withColumn("session_id", F.lit(None).cast("string"))
    return numbered.select(*facts.columns).unionByName(rest.select(*facts.columns))


def upsert_dim_users(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge the batch's user rows into the prior user dimension (complete next snapshot)."""
    b = batch.select([F.col(c).alias(f"b_{c}") for c in batch.columns])
    keys = batch.select("user_id").distinct()
    untouched = prior.join(keys, "user_id", "left_anti")
    touched = prior.join(keys, "user_id", "left_semi")
    # P: the current prior row with the latest last appearance (ties: smallest user_sk).
    pick = Window.partitionBy("user_id", "is_current").orderBy(
        F.col("last_seen_at").desc_nulls_last(), F.col("user_sk").asc()
    )
    ranked = touched.withColumn("_p", F.when(F.col("is_current"), F.row_number().over(pick)))
    primary = ranked.where(F.col("_p") == 1).drop("_p")
    others = ranked.where(F.col("_p").isNull() | (F.col("_p") != 1)).drop("_p").withColumn("is_current", F.lit(False))
    merged = b.join(primary, b["b_user_id"] == primary["user_id"], "left").select(
        F.coalesce("user_sk", "b_user_sk").alias("user_sk"),
        F.col("b_user_id").alias("user_id"),
        F.when(F.col("user_id").isNull(), F.col("b_first_platform"))
        .otherwise(F.coalesce("first_platform", "b_first_platform")).alias("first_platform"),
        F.col("b_last_platform").alias("last_platform"),
        F.least("first_seen_at", "b_first_seen_at").alias("first_seen_at"),
        F.greatest("last_seen_at", "b_last_seen_at").alias("last_seen_at"),
        F.when(F.col("user_id").isNull(), F.col("b_total_sessions"))
        .otherwise(F.coalesce("total_sessions", F.lit(0)) + F.col("b_total_sessions")).cast("int").alias("total_sessions"),
        F.lit(True).alias("is_current"),
    )
    cols = batch.columns
    return untouched.select(*cols).unionByName(others.select(*cols)).unionByName(merged.select(*cols))


def upsert_dim_items(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """Refresh last appearance of current products seen in the batch and insert unseen ones.

    Attributes of stored products are never changed.
    """
    seen = batch.select("item_id", F.col("last_seen_at").alias("_b_last"))
    refreshed = prior.join(seen, "item_id", "left").withColumn(
        "last_seen_at",
        F.when(F.col("is_current") & F.col("_b_last").isNotNull(), F.greatest("last_seen_at", "_b_last"))
        .otherwise(F.col("last_seen_at")),
    ).select(*prior.columns)
    current_ids = prior.where(F.col("is_current")).select("item_id").distinct()
    inserted = batch.join(current_ids, "item_id", "left_anti").select(*prior.columns)
    return refreshed.unionByName(inserted)


def sessions_since_load(loaded_events: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Per current user row: distinct sessions among facts processed after its last appearance.

    Facts are first reduced to one row per (user, session) with the session's
    latest load time, so an active user's rows are combined map-side before the
    join with the dimension.
    """
    per_session = (
        loaded_events.where(F.col("processed_at").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(F.max("processed_at").alias("_latest"))
    )
    current = user_dim.where(F.col("is_current")).select("user_sk", "user_id", "last_seen_at")
    cond = (current["user_id"] == per_session["user_id"]) & (
        current["last_seen_at"].isNull() | (per_session["_latest"] > current["last_seen_at"])
    )
    joined = current.join(per_session, cond, "left")
    return joined.groupBy(current["user_sk"], current["user_id"]).agg(
        F.count(per_session["session_id"]).cast("bigint").alias("new_sessions")
    )
