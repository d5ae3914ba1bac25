"""Queries that use few item fields read only those, with the same values."""

import json

from pyspark.sql import functions as F

from shopflow.plans import gold, silver

# Made-up item lists: JSON, key=value text, an empty object, a missing field and parameters that are no list.
_LISTS = [
    [{"item_id": "a", "item_list_name": "Top", "price": 2, "item_params": [{"key": "in_stock", "value": {"int_value": 1}}]}, {"price": 3}],
    "[{item_id=b, item_list_name=New, price=4, item_params=[{key=in_stock, value={int_value=0}}]}, {item_id=c, item_list_name=null}]",
    [{}, {"item_id": "d", "item_list_name": "Top"}],
    [{"item_id": "e", "item_list_name": "Top", "item_params": "none"}, {"item_id": "f", "item_list_name": "New"}],
    [1, {"item_id": "g", "item_list_name": "Top"}, None],
    json.dumps([{"item_id": "h", "item_list_name": "New"}])[:-1],
]


def _messages(spark):
    rows = [(str(n), "u", n, "view_item", "IOS", items if isinstance(items, str) else json.dumps(items)) for n, items in enumerate(_LISTS)]
    return spark.createDataFrame(rows, "message_id string, user_id string, event_timestamp_micros long, event_name string, platform string, items_text string")


def test_named_fields_have_the_values_of_a_whole_read(spark):
    messages = _messages(spark)

    def names(df):
        return df.select("message_id", F.transform("items", lambda i: i["item_list_name"]).alias("names"), "items_flagged").collect()

    few = silver.with_items(messages, ("item_list_name",))
    assert few.schema["items"].dataType.elementType.fieldNames() == ["item_list_name"]
    assert sorted(map(repr, names(few))) == sorted(map(repr, names(silver.with_items(messages))))


def test_item_facts_hold_the_columns_of_the_read_fields(spark):
    whole = gold.engagement_rows(_messages(spark))
    few = gold.engagement_rows(_messages(spark), fields=("item_list_name", "item_list_index"))
    assert "item_list_name" in few.columns and "position_in_list" in few.columns
    assert not {"item_id", "price", "total_price", "has_discount", "in_stock"} & set(few.columns)
    columns = ["event_item_id", "item_list_name", "position_in_list", "session_id"]
    assert sorted(map(repr, few.select(*columns).collect())) == sorted(map(repr, whole.select(*columns).collect()))
