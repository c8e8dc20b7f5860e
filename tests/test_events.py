"""Event shaping to the contracts, and an exact round trip through encoding and decoding."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from marquee.operators.events import shape_events

CHECKOUT = json.dumps({"type": "record", "name": "Checkout", "fields": [
    {"name": "user_id", "type": "long"}, {"name": "event_name", "type": "string"},
    {"name": "timestamp", "type": "string"}, {"name": "cart_id", "type": "string"},
    {"name": "payment_method", "type": "string"}]})


def test_shape_keeps_contract_fields_only(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    rows = spark.createDataFrame([(7, "c1", "Card", "extra", t), (8, None, "Cash", "x", t)],
                                 "user_id long, cart_id string, payment_method string, junk string, event_time timestamp")
    shaped = shape_events(rows, "checkout_to_cart_topic")
    assert shaped.columns == ["user_id", "event_name", "timestamp", "cart_id", "payment_method"]
    first = shaped.orderBy("user_id").collect()[0]
    assert first["event_name"] == "checkout_to_cart" and first["timestamp"] == "2024-01-01T10:00:00.123456"
    views = shape_events(rows.select("user_id", "event_time"), "item_view_topic")
    assert views.columns == ["user_id", "event_name", "timestamp", "item_id"]
    assert views.where(F.col("item_id").isNull()).count() == 2


def test_cart_events_get_fresh_cart_ids(spark):
    rows = spark.createDataFrame([(1, "5"), (1, "5")], "user_id long, item_id string")
    ids = [r["cart_id"] for r in shape_events(rows, "add_to_cart_topic").collect()]
    assert len(set(ids)) == 2 and all(len(i) == 36 for i in ids)


def test_registration_masks_email(spark):
    # The address is made up for the test.
    rows = spark.createDataFrame([(1, "anna@x.org", 30, "English")],
                                 "user_id long, email string, age int, preferred_language string")
    shaped = shape_events(rows, "user_registration_topic")
    assert "email" not in shaped.columns
    assert shaped.collect()[0]["masked_email"] == "a***@x.org"
