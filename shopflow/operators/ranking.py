"""Number the rows of a whole table in a sort order, without a single-task window.

The table is sorted by ranges, each partition numbers its own rows, and the
partitions' sizes give the offsets. Only one row per partition is summed in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import new_run_dir


def running_total(parts: DataFrame, part: str, amount: str, total: str) -> DataFrame:
    """Add to each partition's row the sum of ``amount`` over the partitions before it."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(total, F.coalesce(F.sum(amount).over(before), F.lit(0)))


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0 for the first row in ``order``, 1 for the next, and so on.

    Ties are numbered in any order. The sorted rows are stored once, so the
    numbers stay the same if a task runs again.
    """
    path = new_run_dir(df.sparkSession, "numbered")
    df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright(name, 33))
    sizes = running_total(stored.groupBy("_part").agg(F.count("*").alias("_rows")), "_part", "_rows", "_before")
    within = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(sizes, "_part").withColumn(name, F.col("_before") + within).select(*df.columns, name)


def dense_rank(df: DataFrame, value: str, order: Column, name: str) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` in ``order``, from 1; rows of equal value share a rank, nulls too.

    The rows are stored once. Only distinct values are numbered, so a value that
    most rows share is one row in the sort, and its rows stay spread over tasks.
    """
    path = new_run_dir(df.sparkSession, "ranked")
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    ranks = number_rows(stored.select(value).distinct(), [order], name).withColumnRenamed(value, "_value")
    ranked = stored.join(ranks, F.col(value).eqNullSafe(F.col("_value")))
    return ranked.select(*df.columns, (F.col(name) + 1).alias(name))
