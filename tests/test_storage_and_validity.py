"""Storage paths, stream sources and odd message bodies. All bodies here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import at, body, deliveries
from shopflow import jobs
from shopflow.plans import layers, silver
from shopflow.schemas import LANDED_FILES
from shopflow.sources.queue import decode_deliveries
from shopflow.sources.tables import path_exists, read_table, write_table

GOOD = '"event_timestamp": 1709287200000000, "event_name": "view_item", "platform": "IOS"'


def reasons(spark, bodies):
    rows = decode_deliveries(deliveries(spark, [(str(i), "r", b, at(0)) for i, b in enumerate(bodies)])).collect()
    return [r.reasons for r in sorted(rows, key=lambda r: int(r.message_id))]


def test_only_one_whole_object_with_text_ids_is_valid(spark):
    whole = f'{{"user_id": "a", {GOOD}}}'
    valid = [whole, f"\n\t {whole} \r\n", whole.replace('"a"', '"5"'), whole.replace('"a"', '"{x}"'), whole.replace("1709287200000000", "-5")]
    assert reasons(spark, valid) == [[]] * len(valid)
    assert reasons(spark, [f"{whole} garbage", whole * 2, whole[:-3], "5", "[]", None]) == [["body_not_json"]] * 6
    assert reasons(spark, [whole.replace('"a"', other) for other in ("5", '{"a": 1}', "[1]", "true", "null")]) == [["missing_user_id"]] * 5
    assert reasons(spark, [whole.replace("1709287200000000", '"-5"')]) == [["bad_event_timestamp"]]


def test_cut_json_items_give_flagged_rows(spark):
    items = json.dumps('[{"item_id": "A"}, {"item')
    message = silver.silver_messages(deliveries(spark, [("m", "r", f'{{"user_id": "a", {GOOD}, "items": {items}}}', at(0))]))
    assert [(r.item_id, r.items_flagged) for r in silver.normalize_items(message).collect()] == [("A", True)]


def test_items_of_mixed_lists_are_kept(spark):
    lists = ['[{"item_id": "A"}, 5]', '[{"item_id": "A=b"}, {}, null, "x", {"item_id": "C"}]', "[{}]"]
    bodies = [f'{{"user_id": "a", {GOOD}, "items": {items}}}' for items in lists]
    messages = silver.silver_messages(deliveries(spark, [(str(i), "r", b, at(0)) for i, b in enumerate(bodies)]))
    rows = silver.normalize_items(messages).collect()
    assert sorted((r.message_id, r.item_id) for r in rows) == [("0", "A"), ("1", "A=b"), ("1", "C")]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_stored_tables_are_found_by_any_path(spark, tmp_path, prefix):
    path = f"{prefix}{tmp_path}/table"
    assert not path_exists(spark, path)
    rows = spark.range(4000).select("id", F.when(F.col("id") < 10, "2024-03-02").otherwise("2024-03-01").alias("day"))
    assert read_table(spark, path, rows.schema).count() == 0
    write_table(rows, path, "day")
    assert read_table(spark, path, rows.schema).groupBy("day").count().count() == 2
    assert read_table(spark, path, rows.schema).count() == 4000


def test_streams_read_a_folder_of_part_files_and_an_empty_queue(spark, tmp_path):
    queue = deliveries(spark, [(str(i), "r", body(user=f"u{i % 3}"), at(i)) for i in range(30)])
    for name, rows, files in (("full", queue, 5), ("invalid", queue.withColumn("body", F.lit("x")), 1), ("empty", queue.limit(0), 1)):
        rows.repartition(files).write.parquet(os.path.join(tmp_path, name, "queue_messages.parquet"))
    assert jobs.land_bronze_job(spark, f"{tmp_path}/full").count() == 30
    assert jobs.streaming_gold_load_job(spark, f"{tmp_path}/full").count() == 30
    assert jobs.streaming_gold_load_job(spark, f"{tmp_path}/invalid").count() == 0
    counts = layers.run_layers(spark, queue.limit(0), f"{tmp_path}/layers").collect()
    assert counts and all(r.row_count == 0 for r in counts)
