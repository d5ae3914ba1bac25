"""Ordered-sequence operators that stay balanced when one key is very large.

``number_runs`` numbers maximal runs of consecutive rows within a key (a run
breaks where ``breaks(prev, cur)`` holds); ``with_next`` attaches the following
row's value. Both would naively be ``Window.partitionBy(key)`` jobs, which put
every row of a hot key (a popular product, an automated user's session) in one
task. Here rows are split by (key, chunk), where the chunk is a coarse bucket of
the ordering's leading time column; each chunk is processed on its own and a
per-key window runs only over one summary row per chunk, whose count is bounded
by the time span rather than by the data volume. The results do not depend on
the chunk length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MICROS = 3600 * 1_000_000


def time_chunk(micros_col: str, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> Column:
    """Floor of epoch microseconds to a chunk number (correct for negative times too)."""
    return F.expr(f"({micros_col} - pmod({micros_col}, {chunk_micros}L)) div {chunk_micros}L")


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    breaks: Callable[[Column, Column], Column],
    chunk: Column,
    out_col: str = "run_number",
) -> DataFrame:
    """Add ``out_col``: 1-based run number within ``keys`` in ``order``.

    ``breaks(prev, cur)`` receives structs of ``values`` for two consecutive rows
    and is true where a new run starts. The first row of a key always starts run 1.
    The leading ``order`` column must be monotone in ``chunk``.
    """
    keys, order = list(keys), list(order)
    cur = F.struct(*values)
    staged = df.withColumn("_chunk", chunk).withColumn("_cur", cur)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    prev = F.lag("_cur").over(w)
    inner = staged.withColumn("_brk", F.coalesce(breaks(prev, F.col("_cur")), F.lit(False)) & prev.isNotNull())
    inner = inner.withColumn("_brk", F.col("_brk").cast("int"))
    inner = inner.withColumn("_cum", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    ord_struct = F.struct(*order)
    per_key = Window.partitionBy(*keys).orderBy("_chunk")
    summary = (
        inner.groupBy(*keys, "_chunk")
        .agg(
            F.min_by("_cur", ord_struct).alias("_first"),
            F.max_by("_cur", ord_struct).alias("_last"),
            F.sum("_brk").alias("_inner"),
        )
        .withColumn("_prev_last", F.lag("_last").over(per_key))
        .withColumn(
            "_first_brk",
            F.when(F.col("_prev_last").isNull(), 1)
            .otherwise(F.coalesce(breaks(F.col("_prev_last"), F.col("_first")), F.lit(False)).cast("int")),
        )
        .withColumn(
            "_before",
            F.coalesce(
                F.sum(F.col("_first_brk") + F.col("_inner")).over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(*keys, "_chunk", "_first_brk", "_before")
    )
    return (
        inner.join(summary, [*keys, "_chunk"])
        .withColumn(out_col, (F.col("_before") + F.col("_first_brk") + F.col("_cum")).cast("int"))
        .drop("_chunk", "_cur", "_brk", "_cum", "_first_brk", "_before")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the next row within ``keys`` in ``order`` (null for the last)."""
    keys, order = list(keys), list(order)
    staged = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    inner = staged.withColumn("_nxt", F.lead(value).over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull()
    )
    per_key = Window.partitionBy(*keys).orderBy("_chunk")
    summary = (
        inner.groupBy(*keys, "_chunk")
        .agg(F.min_by(value, F.struct(*order)).alias("_head"))
        .withColumn("_next_head", F.lead("_head").over(per_key))
        .select(*keys, "_chunk", "_next_head")
    )
    return (
        inner.join(summary, [*keys, "_chunk"])
        .withColumn(out_col, F.when(F.col("_is_last"), F.col("_next_head")).otherwise(F.col("_nxt")))
        .drop("_chunk", "_nxt", "_is_last", "_next_head")
    )
