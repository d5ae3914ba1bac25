"""Type-2 product history: one row per run of unchanged attributes.

Runs are numbered with the chunked run operator, so a heavily viewed product is
spread over many tasks; only one summary row per product and time chunk meets
in a per-product window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import md5_key
from shopflow.operators.dedup import keep_first
from shopflow.operators.runs import number_runs, time_chunk
from shopflow.schemas import ITEM_ATTRIBUTES
from shopflow.session import new_run_dir, storage_root
from shopflow.sources.tables import write_and_read


def _changed(prev: Column, cur: Column) -> Column:
    same = F.lit(True)
    for a in ITEM_ATTRIBUTES:
        same = same & prev[a].eqNullSafe(cur[a])
    return ~same


_ORDER = ["event_timestamp_micros", "message_id", "item_index"]


def _numbered(items: DataFrame) -> DataFrame:
    """Item rows with ``version``, the number of their run of equal attributes within the product.

    Rows are dealt by product and day, also where a join has dealt them by
    product alone, so that no task gets all rows of a popular one.
    """
    day = time_chunk("event_timestamp_micros", 24 * 3600 * 1_000_000)
    rows = items.where(F.col("item_id").isNotNull()).select("item_id", *_ORDER, *ITEM_ATTRIBUTES, day.alias("_day"))
    # Stored once: numbering runs reads the rows twice, and would parse all item lists again.
    rows = write_and_read(rows.sparkSession, rows, new_run_dir(rows.sparkSession, "item_rows"), rows.schema)
    return number_runs(
        rows.repartition("item_id", "_day"),
        keys=["item_id"],
        order=_ORDER,
        values=list(ITEM_ATTRIBUTES),
        breaks=_changed,
        chunk=F.col("_day"),
        out_col="version",
    )


def item_history_scd2(items: DataFrame) -> DataFrame:
    """``items``: silver item rows with ``event_timestamp_micros``.

    Rows of a product are ordered by (event time, message id, item index); a run
    is a maximal stretch of equal attributes (null equals null), and a product
    returning to earlier attributes starts a new run.
    """
    runs = _numbered(items).groupBy("item_id", "version").agg(
        F.min_by(F.struct(*ITEM_ATTRIBUTES), F.struct(*_ORDER)).alias("_a"),
        F.min("event_timestamp_micros").alias("_from"),
    )
    nxt = F.lead("_from").over(Window.partitionBy("item_id").orderBy("version"))
    runs = runs.withColumn("_to", nxt)
    return runs.select(
        md5_key("item:", "item_id", "version").alias("item_sk"),
        "item_id",
        F.col("version").cast("int"),
        *[F.col(f"_a.{a}").alias(a) for a in ITEM_ATTRIBUTES],
        F.timestamp_micros("_from").alias("valid_from"),
        F.timestamp_micros("_to").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
    )


def merge_item_history(prior: DataFrame, items: DataFrame) -> DataFrame:
    """The product dimension after a batch, with one row for each run of unchanged attributes.

    ``items`` are silver item rows with ``event_timestamp_micros``; only those
    later than the product's current row count. If their first run has that row's
    attributes, it goes on; every other run becomes a new row, and the last one is
    the current one. Products without later items stay as they are, so merging
    the same batch again changes nothing.
    """
    seen = F.unix_micros("last_seen_at")
    current = keep_first(prior.where("is_current"), ["item_id"], [seen.desc_nulls_last(), F.col("item_sk").asc()])
    rows = prior.groupBy("item_id").agg(F.count("*").alias("_prior"))
    known = rows.join(current.select("item_id", F.col("item_sk").alias("_sk"), seen.alias("_seen"), F.struct(*ITEM_ATTRIBUTES).alias("_had")), "item_id", "left")
    later = items.join(known.select("item_id", "_seen"), "item_id", "left").where("_seen IS NULL OR event_timestamp_micros > _seen")
    runs = _numbered(later).groupBy("item_id", "version").agg(
        F.any_value(F.struct(*ITEM_ATTRIBUTES)).alias("_a"), F.min("event_timestamp_micros").alias("_from"), F.max("event_timestamp_micros").alias("_to"))
    runs = runs.join(known, "item_id", "left")
    goes_on = (F.col("version") == 1) & F.col("_sk").isNotNull() & ~_changed(F.col("_had"), F.col("_a"))
    storage_root(prior.sparkSession)
    runs = runs.withColumn("_goes_on", goes_on).checkpoint()  # used three times below
    products = runs.groupBy("item_id").agg(
        F.max("version").alias("_runs"), F.max(F.col("_goes_on").cast("int")).alias("_kept"),
        F.max(F.when(F.col("_goes_on"), F.col("_to"))).alias("_until"), F.max("_sk").alias("_sk"))

    inserted = runs.where(~F.col("_goes_on")).join(products.select("item_id", "_runs", "_kept"), "item_id")
    number = F.coalesce("_prior", F.lit(0)) + F.col("version") - F.col("_kept")
    added = inserted.select(
        md5_key("item:", "item_id", number).alias("item_sk"), "item_id", *[F.col(f"_a.{a}").alias(a) for a in ITEM_ATTRIBUTES],
        F.timestamp_micros("_from").alias("first_seen_at"), F.timestamp_micros("_to").alias("last_seen_at"),
        (F.col("version") == F.col("_runs")).alias("is_current"))
    own = F.coalesce((F.col("item_sk") == F.col("_sk")) & (F.col("_kept") == 1), F.lit(False))
    stored = prior.join(products, "item_id", "left").withColumns({
        "last_seen_at": F.when(own, F.timestamp_micros("_until")).otherwise(F.col("last_seen_at")),
        "is_current": F.when(F.col("_runs").isNull(), F.col("is_current")).otherwise(own & (F.col("_runs") == 1)),
    })
    return stored.select(*prior.columns).unionByName(added.select(*prior.columns))
