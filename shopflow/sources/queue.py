"""Queue deliveries: decode, validate and pick one delivery per message.

A delivery is valid when its body is a JSON object whose ``event_timestamp`` is
an integer (a JSON integer or a string of ASCII digits) and whose ``user_id``,
``event_name`` and ``platform`` are JSON strings. Invalid deliveries
keep their body unchanged and carry the reasons, in a fixed order, so they can
be routed to a quarantine while the rest of the batch loads.

The body is decoded once with ``from_json`` into text leaves; every later cast
is a JVM-side ``try_cast``, so a malformed value nulls one field and never fails
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shopflow.functions.columns import DIGITS
from shopflow.schemas import BODY, QUEUE_MESSAGES
from shopflow.sources.tables import in_partitions

REASONS = (
    "body_not_json",
    "missing_event_timestamp",
    "bad_event_timestamp",
    "missing_user_id",
    "missing_event_name",
    "missing_platform",
)


def read_queue_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder or file of queue deliveries with the declared schema."""
    return in_partitions(spark.read.schema(QUEUE_MESSAGES).parquet(path))


# JSON as the standard has it: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_object(text: Column, schema: StructType) -> Column:
    """Read a text that should hold one JSON object: a list whose first element has its fields. See ``is_object``.

    The reader ignores what follows a complete value. So the text is read as an
    element of a list, and the next one is a mark that no text holds: its own hash.
    """
    element = StructType([*schema.fields, StructField("_none", StringType())])
    marked = F.concat(F.lit("["), text, F.lit(',{"_none":"'), _mark(text), F.lit('"}]'))
    return F.from_json(marked, ArrayType(element), _STRICT)


def is_object(text: Column, parsed: Column) -> Column:
    """Whether the whole text is one JSON object; false for null. Any other text moves or hides the mark."""
    marked = F.get(parsed, F.lit(1))["_none"] == _mark(text)
    return F.coalesce(F.get(parsed, F.lit(0)).isNotNull() & marked & (F.size(parsed) == 2), F.lit(False))


def _json_type(body: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), f"$.{field}", "variant"))


def json_string(body: Column, field: str, text: Column) -> Column:
    """The field if it is a JSON string. Only text that could stem from another type is looked up again."""
    doubtful = text.rlike(r"^(-?[0-9][0-9.eE+-]*$|[\[{]|true$|false$)")
    return F.when(F.when(doubtful, _json_type(body, field) == "STRING").otherwise(True), text)


def event_micros(text: Column, field: str, value: Column) -> Column:
    """The field's ``value`` if it is a JSON integer or a string of ASCII digits."""
    negative = value.rlike(r"^-[0-9]+\z")
    whole = F.when(negative, _json_type(text, field) == "BIGINT").otherwise(value.rlike(DIGITS))
    return F.when(whole, value.try_cast("bigint"))


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery with the decoded body fields, validity reasons and flag.

    Adds: is_json, ts_text, event_timestamp_micros, user_id, event_name, platform,
    replay_text, items_text, reasons (array<string>) and is_valid.
    """
    body, b = F.col("body"), F.get("_b", F.lit(0))
    fields = {
        "is_json": is_object(body, F.col("_b")),
        "ts_text": b["event_timestamp"],
        "event_timestamp_micros": event_micros(body, "event_timestamp", b["event_timestamp"]),
        **{f: json_string(body, f, b[f]) for f in ("user_id", "event_name", "platform")},
        "replay_text": b["replay_timestamp"],
        "items_text": b["items"],
    }
    decoded = deliveries.withColumn("_b", parse_object(body, BODY)).select(
        *deliveries.columns, *[c.alias(name) for name, c in fields.items()])
    is_json, ts_text = F.col("is_json"), F.col("ts_text")
    reasons = F.array_compact(F.array(
        F.when(~is_json, F.lit(REASONS[0])),
        F.when(is_json & ts_text.isNull(), F.lit(REASONS[1])),
        F.when(is_json & ts_text.isNotNull() & F.col("event_timestamp_micros").isNull(), F.lit(REASONS[2])),
        F.when(is_json & F.col("user_id").isNull(), F.lit(REASONS[3])),
        F.when(is_json & F.col("event_name").isNull(), F.lit(REASONS[4])),
        F.when(is_json & F.col("platform").isNull(), F.lit(REASONS[5])),
    ))
    # Exploding a list of one keeps filters on validity above the decode step; below it they would parse each body again.
    return decoded.select("*", F.explode_outer(F.array(reasons)).alias("reasons")).withColumn("is_valid", F.size("reasons") == 0)


def first_valid_delivery(decoded: DataFrame) -> DataFrame:
    """Valid deliveries, one per message_id: earliest received_at, then smallest receipt_handle.

    Valid deliveries rank first inside the per-message window and the validity
    test is applied to the winner, so the optimizer cannot move it below the
    decode step (where it would parse each body once more).
    ``arrived_at`` keeps the winner's received_at (the message's first valid arrival).
    """
    w = Window.partitionBy("message_id").orderBy(
        F.col("is_valid").desc(), F.col("received_at").asc(), F.col("receipt_handle").asc()
    )
    ranked = decoded.withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") == 1) & F.col("is_valid")).drop("_rn") \
        .withColumnRenamed("received_at", "arrived_at")
