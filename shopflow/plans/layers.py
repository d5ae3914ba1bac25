"""Writing the layers: bronze, silver and gold tables and their Parquet exports.

``run_layers`` is the batch entry point: it lands bronze, builds silver and gold
up to a target layer and reports each written table's row count. Paths are
deterministic under the root it is given and every write replaces what the same
input wrote before, so a rerun yields the same tables and counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.plans import gold, silver
from shopflow.session import new_run_dir
from shopflow.sources.tables import read_table, write_and_read, write_table
from shopflow.streaming.pipeline import bronze_rows

LAYER_ORDER = ("bronze", "silver", "gold")
# Tables exported as whole snapshots next to the layer tables.
SNAPSHOT_TABLES = ("silver_items", "fact_event_items", "dim_items", "dim_users")


def build_tables(messages: DataFrame) -> dict[str, DataFrame]:
    """The six layer tables from one set of silver messages.

    The decoded messages are stored in the shared storage folder, so the six
    writes don't decode them again, and each reads only the columns it needs.
    """
    m = silver.with_items(messages).select(
        "message_id", "user_id", "event_timestamp_micros", "event_name", "platform", "replay_text", "items", "items_flagged")
    m = write_and_read(m.sparkSession, m, new_run_dir(m.sparkSession, "messages"), m.schema)
    return {
        "silver_events": silver.silver_events(m),
        "silver_items": silver.silver_items_from(m),
        "fact_events": gold.fact_events(m),
        "fact_event_items": gold.fact_event_items_from(m),
        "dim_items": gold.dim_items_from(m),
        "dim_users": gold.dim_users(m),
    }


def _with_partition(name: str, df: DataFrame) -> tuple[DataFrame, str | None]:
    part = schemas.TABLES[name][2]
    if part and part not in df.columns:
        df = df.withColumn(part, F.date_format("event_timestamp", "yyyy-MM-dd"))
    return df, part


def table_schema(name: str) -> schemas.StructType:
    schema = schemas.TABLES[name][1]
    part = schemas.TABLES[name][2]
    if part and part not in schema.fieldNames():
        schema = schemas.struct(*[(f.name, f.dataType) for f in schema.fields], (part, schemas.StringType()))
    return schema


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table under ``root/<name>``; report rows per table and partition written.

    Event tables are partitioned by UTC event date with dynamic partition
    overwrite; the rest are whole snapshots. Counts are read back from the files.
    """
    reports = []
    for name, df in tables.items():
        path = os.path.join(root, name)
        staged, part = _with_partition(name, df)
        write_table(staged, path, part)
        stored = read_table(spark, path, table_schema(name))
        if part:
            rep = stored.groupBy(F.col(part).alias("partition_date")).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            rep = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(None).cast("string").alias("partition_date"), "row_count"
            )
        reports.append(rep.select(F.lit(name).alias("table_name"), "partition_date",
                                  F.col("row_count").cast("bigint")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an exported table back with its declared schema (typed empty when the folder is missing)."""
    schema = schemas.TABLES[name][1]
    stored = read_table(spark, os.path.join(root, name), table_schema(name))
    return stored.select(*schema.fieldNames())


def run_layers(spark: SparkSession, deliveries: DataFrame, root: str, target_layer: str = "gold") -> DataFrame:
    """Land bronze, then silver and gold tables up to ``target_layer``; one row-count row per table written."""
    if target_layer not in LAYER_ORDER:
        raise ValueError(f"target_layer must be one of {LAYER_ORDER}")
    stop = LAYER_ORDER.index(target_layer)
    counts: list[tuple[str, str, DataFrame]] = []

    bronze_path = os.path.join(root, "bronze")
    landed = bronze_rows(deliveries)
    write_table(landed, bronze_path, "ingest_date")
    bronze = read_table(spark, bronze_path, landed.schema)
    counts.append(("bronze", "bronze", bronze))

    if stop >= 1:
        # Silver reads the same batch of deliveries that bronze landed (arrival times included).
        tables = build_tables(silver.silver_messages(deliveries))
        wanted = [n for n, spec in schemas.TABLES.items() if LAYER_ORDER.index(spec[0]) <= stop]
        layer_root = os.path.join(root, "tables")
        for name in wanted:
            staged, part = _with_partition(name, tables[name])
            write_table(staged, os.path.join(layer_root, name), part)
            counts.append((schemas.TABLES[name][0], name, read_export(spark, layer_root, name)))
        if stop >= 2:
            snap_root = os.path.join(root, "snapshots")
            for name in SNAPSHOT_TABLES:
                write_table(read_export(spark, layer_root, name), os.path.join(snap_root, name))

    out = None
    for layer, name, df in counts:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out
