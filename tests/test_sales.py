"""Checkout pricing and item resolution on a small catalog and cart table."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, spark_rows
from marquee.operators import catalog as C
from marquee.operators import sales as S
from marquee.plans import sales

T0 = dt.datetime(2025, 3, 3, 10, 0)


def tables(spark):
    latest = spark.createDataFrame([(1, "Alpha", 19.99, "f"), (10, "Padded", 7.25, "f")],
                                   "movie_id int, title string, parsed_price float, file_name string")
    stored = spark.createDataFrame([("a", 1, "add_to_cart", "t", "1"), ("b", 1, "add_to_cart", "t", "010")],
                                   "cart_id string, user_id long, event_name string, timestamp string, item_id string")
    adds = spark.createDataFrame([
        ("c", "x7", 0, 1, T0), ("d", "99", 0, 2, T0),
        ("b", "1", 0, 3, T0),                                  # stored cart b wins
        ("e", "10", 1, 1, T0 + dt.timedelta(seconds=5)),
        ("e", "1", 0, 4, T0 + dt.timedelta(seconds=9))],       # earliest record of e wins
        "cart_id string, item_id string, partition int, offset long, broker_timestamp timestamp")
    return latest, S.carts(stored, adds)


def checkouts(spark, carts):
    rows = [(0, i, 7, c, T0) for i, c in enumerate(carts)]
    return spark.createDataFrame(rows, "partition int, offset long, user_id long, cart_id string, event_ts timestamp")


def test_price_and_unmatched(spark):
    latest, cart_table = tables(spark)
    co = checkouts(spark, ["a", "a", "b", "c", "z", "d", "e", None])
    priced = {r["offset"]: (r["movie_id"], round(r["purchase_amount"], 2))
              for r in S.price_checkouts(co, cart_table, latest).collect()}
    assert priced == {0: (1, 19.99), 1: (1, 19.99), 2: (10, 7.25), 6: (10, 7.25)}
    unmatched = {r["offset"]: r["reason"] for r in S.unmatched_checkouts(co, cart_table, latest).collect()}
    assert unmatched == {3: "bad_item", 4: "no_cart", 5: "no_movie", 7: "no_cart"}
    totals = {r["movie_id"]: (round(r["total_sales"], 2), r["checkouts"])
              for r in S.checkout_sales(S.price_checkouts(co, cart_table, latest)).collect()}
    assert totals == {1: (39.98, 2), 10: (14.5, 2)}


def test_orphan_item_refs(spark):
    latest, _ = tables(spark)
    views = spark.createDataFrame([("1",), ("01",), ("7",), ("07",), ("x1",), (None,)], "item_id string")
    adds = spark.createDataFrame([("7",), ("10",)], "item_id string")
    got = {r["item_id"]: (r["views"], r["cart_adds"]) for r in S.orphan_item_refs(views, adds, latest).collect()}
    assert got == {"7": (1, 1), "07": (1, 0), "x1": (1, 0)}


def test_checkouts_take_the_price_in_force(spark, sf):
    """Each checkout against a search through all deliveries of its movie; later prices never fill a gap."""
    deliveries = C.delivered_prices(spark.read.parquet(f"{sf}/catalog_lines.parquet")).collect()
    prices = {}
    for d in deliveries:
        prices.setdefault(d["movie_id"], []).append((d["file_time"], d["file_name"], d["parsed_price"]))
    want = []
    for r in sales.price_checkouts(spark, sf).collect():
        in_force = max((p for p in prices[r["movie_id"]] if r["event_ts"] and p[0] <= r["event_ts"]), default=(None,) * 3)
        want.append((r["partition"], r["offset"], r["movie_id"], r["event_ts"], in_force[2], in_force[1]))
    got = spark_rows(sales.checkout_prices_at_sale(spark, sf))
    assert_same_rows(got, want)
    assert any(r[4] is None for r in got) and len({r[5] for r in got}) > 2
