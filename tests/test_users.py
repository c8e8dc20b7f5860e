"""Email masking, sign-up rules and keyed tables on small inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from marquee.functions.text import iso_event_time, mask_email
from marquee.operators import users as U
from marquee.plans import users


def test_mask_email(spark):
    # Addresses are made up for the test.
    cases = [("user7@example.com", "u***@example.com"), ("a@b", "a***@b"), ("a@", "a***@"),
             ("ab", "invalid_email"), ("a@b@c", "invalid_email"), ("", "invalid_email"),
             ("@x", "invalid_email"), (None, None), (" b@x", " ***@x"), ("ñu@x.es", "ñ***@x.es")]
    df = spark.createDataFrame([(e,) for e, _ in cases], "email string")
    got = [r[0] for r in df.select(mask_email(F.col("email"))).collect()]
    assert got == [m for _, m in cases]


def test_iso_time_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0),),
                                (dt.datetime(2024, 1, 1, 10, 0, 0, 123456),),
                                (dt.datetime(2024, 1, 1, 10, 0, 0, 120000),)], "t timestamp")
    got = [r[0] for r in df.select(iso_event_time(F.col("t"))).collect()]
    assert got == ["2024-01-01T10:00:00", "2024-01-01T10:00:00.123456", "2024-01-01T10:00:00.120000"]


def test_first_submission_of_new_users(spark):
    # Users and addresses are made up for the test.
    stored = spark.createDataFrame([(1, 30, "x***@y", "English", "2024-01-01T00:00:00")],
                                   "user_id long, age int, masked_email string, preferred_language string, timestamp string")
    t = dt.datetime(2024, 1, 2, 10, 0)
    signups = spark.createDataFrame([
        (1, 1, "a@b", 20, "English", t),
        (2, 2, "first@b", 21, "French", t),
        (3, 2, "second@b", 22, "German", t + dt.timedelta(minutes=5)),
        (4, None, "n@b", 23, "English", t),
    ], "signup_id long, user_id long, email string, age int, preferred_language string, submitted_at timestamp")
    rows = U.new_users(signups, stored).collect()
    assert [(r["user_id"], r["masked_email"], r["age"], r["timestamp"]) for r in rows] == [
        (2, "f***@b", 21, "2024-01-02T10:00:00")]


def test_cart_statuses(spark):
    stored = spark.createDataFrame([("a", 1, "add_to_cart", "t", "1")],
                                   "cart_id string, user_id long, event_name string, timestamp string, item_id string")
    t = dt.datetime(2025, 3, 3, 10, 0)
    adds = spark.createDataFrame([
        (0, 1, "a", 5, "add_to_cart", "t", "1", t),
        (0, 2, "b", 5, "add_to_cart", "t", "2", t),
        (1, 1, "b", 6, "add_to_cart", "t", "3", t + dt.timedelta(seconds=1)),
        (0, 3, "c", 5, "add_to_cart", "t", None, t),
    ], "partition int, offset long, cart_id string, user_id long, event_name string, timestamp string, "
       "item_id string, broker_timestamp timestamp")
    got = {r["cart_id"] + str(r["offset"]): r["status"] for r in U.cart_statuses(adds, stored).collect()}
    assert got == {"a1": "duplicate_cart", "b2": "inserted", "b1": "duplicate_cart", "c3": "null_field"}


def test_signup_violations(spark):
    t = dt.datetime(2025, 3, 3)
    signups = spark.createDataFrame([
        (1, 1, "a@b", 20, "English", t), (2, None, "a@b", 20, "English", t),
        (3, 3, "ab", 20, "English", t), (4, 4, "a@b", 17, "English", t),
        (5, 5, "a@b", 71, "English", t), (6, 6, "a@b", 30, "english", t),
        (7, 7, "a@b", 30, " English", t)],
        "signup_id long, user_id long, email string, age int, preferred_language string, submitted_at timestamp")
    got = {r["signup_id"]: r["reason"] for r in U.signup_violations(signups).collect()}
    assert got == {2: "null_field", 3: "invalid_email", 4: "age_out_of_range", 5: "age_out_of_range",
                   6: "unknown_language", 7: "unknown_language"}


def test_rejected_cart_events_are_kept_apart(spark, data_dir, scratch):
    """Every record is in the cart table or in quarantine; a second run inserts nothing."""
    root, carts, rejects = f"{data_dir}/odd", f"{scratch}/carts", f"{scratch}/rejects"
    spark.read.parquet(f"{root}/stored_carts.parquet").write.parquet(carts)
    stored = spark.read.parquet(carts).count()
    first = Counter(r["status"] for r in users.store_cart_events(spark, root, carts, rejects).collect())
    assert spark.read.parquet(carts).count() == stored + first["inserted"]
    assert Counter(r["status"] for r in spark.read.parquet(rejects).collect()) == first - Counter(inserted=first["inserted"])
    again = Counter(r["status"] for r in users.store_cart_events(spark, root, carts, rejects).collect())
    assert again["inserted"] == 0 and again["null_field"] == first["null_field"]
