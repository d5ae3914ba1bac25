"""Skew-tolerant sessionisation: number each user's sessions over their whole history.

A session starts at a user's first event and at every event that comes strictly
more than ``gap`` after the previous one (ordered by time, then a tie-break
column). A plain ``Window.partitionBy(user)`` would send all events of one very
active user to a single task; an automated user can hold a large share of all
events. Instead the work is split into (user, time chunk) partitions:

1. Within each chunk, ``lag`` finds starts among all rows but the chunk's first,
   and a running sum numbers them.
2. One summary row per (user, chunk) holds its first and last time and its
   inner start count. A window over these summaries per user (at most one row
   per chunk of the time span, independent of event volume) decides whether the
   chunk's first row starts a session and how many sessions began before it.
3. The summary is joined back on (user, chunk), which reuses the chunk
   partitioning of step 1 on the event side.

Any chunk length gives identical numbers; it only bounds the size of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schemas import SESSION_GAP_MICROS

DEFAULT_CHUNK_MICROS = 3600 * 1_000_000


def sessionize(
    df: DataFrame,
    user_col: str = "user_id",
    ts_col: str = "event_timestamp_micros",
    tiebreak_col: str = "message_id",
    gap_micros: int = SESSION_GAP_MICROS,
    chunk_micros: int = DEFAULT_CHUNK_MICROS,
    out_col: str = "session_number",
) -> DataFrame:
    """Add ``out_col`` (int, from 1 per user) to every row of ``df``.

    ``ts_col`` must be epoch microseconds (bigint).
    """
    ts = F.col(ts_col)
    chunked = df.withColumn("_chunk", F.expr(f"({ts_col} - pmod({ts_col}, {chunk_micros}L)) div {chunk_micros}L"))

    in_chunk = Window.partitionBy(user_col, "_chunk").orderBy(ts_col, tiebreak_col)
    prev = F.lag(ts).over(in_chunk)
    inner = chunked.withColumn("_inner_start", (prev.isNotNull() & (ts - prev > gap_micros)).cast("int"))
    inner = inner.withColumn(
        "_inner_cum",
        F.sum("_inner_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    per_user = Window.partitionBy(user_col).orderBy("_chunk")
    summary = (
        inner.groupBy(user_col, "_chunk")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_inner_start").alias("_inner_starts"))
        .withColumn("_prev_last", F.lag("_last").over(per_user))
        .withColumn(
            "_first_start",
            (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_micros)).cast("int"),
        )
        .withColumn(
            "_before",
            F.coalesce(
                F.sum(F.col("_first_start") + F.col("_inner_starts")).over(
                    per_user.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(user_col, "_chunk", "_first_start", "_before")
    )

    return (
        inner.join(summary, [user_col, "_chunk"])
        .withColumn(out_col, (F.col("_before") + F.col("_first_start") + F.col("_inner_cum")).cast("int"))
        .drop("_chunk", "_inner_start", "_inner_cum", "_first_start", "_before")
    )
