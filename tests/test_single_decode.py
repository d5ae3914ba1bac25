"""Bodies and item lists are parsed once, however many columns and filters use them."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from shopflow import jobs
from shopflow.plans import layers, quality, silver
from shopflow.schemas import QUEUE_MESSAGES
from shopflow.session import configure
from shopflow.sources.queue import decode_deliveries, is_object, parse_object


def _deliveries(spark):
    # Messages made up for this test.
    items = "[{item_id=A, item_name=Red Shoe, price=null}, {item_id=B, item_params=[{key=in_stock, value={int_value=1}}]}]"
    bodies = [{"event_timestamp": 1709251344097318, "user_id": user, "event_name": "view_item", "platform": "IOS", "items": items}
              for user in ("6e1-a", "7", 7)]
    rows = [(f"m{i}", f"r{i}", json.dumps(body), dt.datetime(2024, 3, 1, 12, i)) for i, body in enumerate(bodies)]
    known = spark.createDataFrame(rows, "message_id string, receipt_handle string, body string, received_at timestamp")
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in QUEUE_MESSAGES.fields])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_decoded_once_also_below_a_filter(spark):
    valid = decode_deliveries(_deliveries(spark)).where("is_valid")
    assert _plan(valid).count("StructField(_none,") == 1
    assert sorted(r.user_id for r in valid.collect()) == ["6e1-a", "7"]


def test_item_lists_are_parsed_once(spark):
    items = silver.silver_items(silver.silver_messages(_deliveries(spark)))
    assert _plan(items).count("ArrowEvalPython") == 1
    assert sorted((r.message_id, r.item_index, r.item_id, r.in_stock) for r in items.collect()) == [
        ("m0", 1, "A", None), ("m0", 2, "B", 1), ("m1", 1, "A", None), ("m1", 2, "B", 1)]


def test_sessions_read_stored_messages(spark, tmp_path):
    _deliveries(spark).write.parquet(str(tmp_path / "queue_messages.parquet"))
    found = jobs.list_items_engagement_job(spark, str(tmp_path))
    assert "queue_messages" not in _plan(found)
    assert jobs.bounce_rate_job(spark, str(tmp_path)).count() == 1


def test_run_log_parses_item_lists_once(spark):
    assert _plan(quality.load_run_log(_deliveries(spark))).count("ArrowEvalPython") == 1


def test_python_workers_hold_few_texts_at_a_time(spark):
    configure(spark)
    held = pandas_udf(lambda texts: texts.map(lambda _: len(texts)), "int")
    assert spark.range(0, 5000, numPartitions=1).select(held("id").alias("held")).agg(F.max("held")).first()[0] <= 1000


def test_one_reading_tells_whether_a_body_is_one_object(spark):
    # Bodies made up for this test, most of them malformed.
    texts = {' {"a": 1}\n': True, "{}": True, '{"a": 1} {': False, '{"a": 1}} x': False, '{"a": 1}] x': False, '{"a": 1}, {"a": 2}': False,
             '{"a": 1}, "b": {"a": 2}': False, '{"a": 1},{"_none":"1"}] x': False, '[{"a": 1}]': False, "5": False, '""': False, "null": False,
             "": False, "]": False, '{"a": 1': False}
    parsed = parse_object(F.col("text"), StructType([StructField("a", StringType())]))
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", parsed.alias("parsed")).select("text", is_object(F.col("text"), F.col("parsed")))
    assert {text: one for text, one in found.collect()} == texts
    assert _plan(decode_deliveries(_deliveries(spark))).count("from_json(") == 1


def test_layer_tables_share_stored_messages_without_bodies(spark):
    items = layers.build_tables(silver.silver_messages(_deliveries(spark)))["silver_items"]
    assert "FileScan parquet" in _plan(items) and "body" not in _plan(items)
    assert items.count() == 4
