"""Builders for small delivery frames. All ids, users and products here are made up for the tests."""

import datetime as dt
import json

from shopflow.schemas import QUEUE_MESSAGES

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
US0 = 1709287200000000  # 2024-03-01T10:00:00Z in epoch microseconds


def body(user="u1", name="view_item", platform="IOS", ts=US0, items=None, **extra):
    b = {"event_timestamp": ts, "user_id": user, "event_name": name, "platform": platform}
    if items is not None:
        b["items"] = items
    b.update(extra)
    return json.dumps(b)


def deliveries(spark, rows):
    """rows: (message_id, receipt_handle, body_text, received_at)."""
    data = [(m, r, b, None, None, t) for m, r, b, t in rows]
    return spark.createDataFrame(data, QUEUE_MESSAGES)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)
