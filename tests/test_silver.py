"""Validation, dedup and item flattening on small hand-built deliveries, odd rows included."""

from decimal import Decimal

from helpers import US0, at, body, deliveries

from shopflow.plans import silver


def test_validity_reasons_in_order(spark):
    df = deliveries(spark, [
        ("m1", "r1", "<html>502</html>", at(0)),
        ("m2", "r2", '{"user_id": "u"}', at(0)),
        ("m3", "r3", body(ts="2024-03-01T10:00:00Z"), at(0)),
        ("m4", "r4", body(ts="1709287200000000"), at(0)),
        ("m5", "r5", body(user=None, platform=None), at(0)),
        ("m6", "r6", "", at(0)),
        ("m7", "r7", "[1, 2]", at(0)),
    ])
    q = {r.message_id: r.reasons for r in silver.quarantine(df).collect()}
    assert q["m1"] == ["body_not_json"]
    assert q["m2"] == ["missing_event_timestamp", "missing_event_name", "missing_platform"]
    assert q["m3"] == ["bad_event_timestamp"]
    assert "m4" not in q
    assert q["m5"] == ["missing_user_id", "missing_platform"]
    assert q["m6"] == ["body_not_json"]
    assert q["m7"] == ["body_not_json"]


def test_dedup_keeps_earliest_valid_delivery(spark):
    df = deliveries(spark, [
        ("m1", "r2", body(platform="ANDROID"), at(5)),
        ("m1", "r1", body(platform="IOS"), at(5)),
        ("m1", "r0", "not json", at(1)),
        ("m1", "r1", body(platform="IOS"), at(5)),
    ])
    m = silver.silver_messages(df).collect()
    assert len(m) == 1
    assert m[0].receipt_handle == "r1" and m[0].platform == "IOS"


def test_silver_events_columns(spark):
    df = deliveries(spark, [("m1", "r1", body(replay_timestamp="2024-03-01T10:05:00Z"), at(0)),
                            ("m2", "r2", body(replay_timestamp="bad"), at(0))])
    rows = {r.message_id: r for r in silver.silver_events(silver.silver_messages(df)).collect()}
    import hashlib

    assert rows["m1"].event_id == hashlib.md5(b"event:m1").hexdigest()
    assert rows["m1"].event_timestamp_micros == US0
    assert rows["m1"].replay_timestamp is not None
    assert rows["m2"].replay_timestamp is None


def _items_of(spark, items_value):
    df = deliveries(spark, [("m1", "r1", body(items=items_value), at(0))])
    return silver.silver_items(silver.silver_messages(df)).orderBy("item_index").collect()


def test_items_forms_agree(spark):
    as_json = [{"item_id": "A", "price": 10.5, "quantity": 2}, {"item_id": "B", "price": "1,5"}]
    as_text = "[{item_id=A, price=10.5, quantity=2}, {item_id=B, price=1,5}]"
    import json as _json

    for value in (as_json, _json.dumps(as_json)):
        rows = _items_of(spark, value)
        assert [(r.item_id, r.price, r.quantity) for r in rows] == [("A", Decimal("10.5000"), 2), ("B", None, 1)]
    rows = _items_of(spark, as_text)
    # Text form: the comma inside '1,5' cuts the price to '1'.
    assert [(r.item_id, r.price, r.quantity) for r in rows] == [("A", Decimal("10.5000"), 2), ("B", Decimal("1.0000"), 1)]


def test_missing_or_garbage_items_give_no_rows(spark):
    for value in (None, [], "garbage", "null"):
        assert _items_of(spark, value) == []


def test_param_pivot_rules(spark):
    def p(key, s=None, i=None, d=None):
        return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": d}}

    items = [
        {"item_id": "A", "price": 1.00005, "item_params": [p("discount", d=9), p("discountt", d=10), p("in_stock", i=1),
                                                         p("number_of_installments", s="3.0")]},
        {"item_id": "B", "price": 100000000, "item_params": [p("in_stock", i=2), p("number_of_installments", s="2.7"),
                                                           p("discounts", s="0")]},
        {"item_id": "C", "item_params": [p("in_stock", s="1"), p("number_of_installments", s="x"),
                                         p("totalPrice", d=21.5), p("Discount", d=5)]},
    ]
    rows = _items_of(spark, items)
    a, b, c = rows
    assert a.price == Decimal("1.0001") and b.price is None
    assert a.discount_amount == Decimal("9.0000")
    assert (a.in_stock, b.in_stock, c.in_stock) == (1, 2, None)
    assert (a.number_of_installments, b.number_of_installments, c.number_of_installments) == (3, 3, None)
    assert b.discounts == "0" and c.discount_amount is None
    assert c.total_price == Decimal("21.5000")


def test_params_long_keeps_repeats_and_number_text(spark):
    items = [{"item_id": "A", "item_params": [
        {"key": "discount", "value": {"double_value": 3.0}},
        {"key": "discount", "value": {"int_value": 7}},
        {"key": None, "value": {"string_value": "x"}},
    ]}]
    df = deliveries(spark, [("m1", "r1", body(items=items), at(0))])
    rows = silver.item_params_long(silver.silver_messages(df)).orderBy("param_position").collect()
    assert [(r.param_position, r.param_key, r.value_text, r.int_value) for r in rows] == [
        (1, "discount", "3.0", None), (2, "discount", "7", 7)
    ]
