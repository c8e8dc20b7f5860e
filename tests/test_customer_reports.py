"""Profiles, retention, session activity and abandoned carts, against record-by-record versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import bruteforce as B
from compare import assert_same_rows, spark_rows
from marquee.operators.landing import CART_TOPIC, CHECKOUT_TOPIC, ITEM_VIEW_TOPIC, REGISTRATION_TOPIC, SIGN_IN_TOPIC, USER_TOPICS
from marquee.plans import catalog, sales, segments, sessions

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def arrival(row: dict) -> tuple:
    return row["broker_timestamp"], row["partition"], row["offset"]


def first_registrations(root: str) -> dict:
    first: dict = {}
    for row in sorted(B.land(root, REGISTRATION_TOPIC), key=arrival):
        if row["user_id"] is not None:
            first.setdefault(row["user_id"], row)
    return first


def monday(ts: dt.datetime) -> dt.date:
    return ts.date() - ts.weekday() * DAY


def test_customer_profile(spark, root):
    counted = [SIGN_IN_TOPIC, ITEM_VIEW_TOPIC, CART_TOPIC, CHECKOUT_TOPIC]
    counts, seen, spent = Counter(), {}, defaultdict(float)
    for topic in USER_TOPICS:
        for row in B.land(root, topic):
            user = row["user_id"]
            if user is not None:
                counts[user, topic] += 1
                seen[user] = max(filter(None, (seen.get(user), row["event_ts"])), default=None)
    for row in sales.price_checkouts(spark, root).collect():
        spent[row["user_id"]] += row["purchase_amount"]
    details = {u: (r["age"], r["preferred_language"]) for u, r in first_registrations(root).items()}
    details |= {r["user_id"]: (r["age"], r["preferred_language"]) for r in B.table(root, "stored_users")}
    expected = [(u, *details.get(u, (None, None)), *(counts[u, t] for t in counted), spent.get(u, 0.0), seen.get(u))
                for u in seen.keys() | {r["user_id"] for r in B.table(root, "stored_users")}]
    assert_same_rows(spark_rows(segments.customer_profile(spark, root)), expected, digits=2)


def test_retention_cohorts(spark, root):
    joined: dict = {}
    for row in B.land(root, REGISTRATION_TOPIC):
        if row["user_id"] is not None and row["event_ts"] is not None:
            joined[row["user_id"]] = min(joined.get(row["user_id"], row["event_ts"]), row["event_ts"])
    users = Counter(map(monday, joined.values()))
    active = {(week, 0): set() for week in users}
    for topic in USER_TOPICS[1:]:
        for row in B.land(root, topic):
            start = joined.get(row["user_id"])
            if start is not None and row["event_ts"] is not None and row["event_ts"] >= start:
                weeks = (monday(row["event_ts"]) - monday(start)).days // 7
                active.setdefault((monday(start), weeks), set()).add(row["user_id"])
    expected = [(week, since, users[week], len(who), len(who) / users[week]) for (week, since), who in active.items()]
    assert_same_rows(spark_rows(segments.retention_cohorts(spark, root)), expected)


def test_session_activity_hourly(spark, root):
    first, found = first_registrations(root), defaultdict(lambda: [0, 0, 0])
    rows = B.sessions(root)
    last = max(B.floor_to(max(start, end or start), 3600) for _, start, end in rows)
    for user, start, end in rows:
        language = first[user]["preferred_language"] if user in first else None
        at, until = B.floor_to(start, 3600), B.floor_to(end, 3600) if end else last
        found[at, language][0] += 1
        if end:
            found[until, language][1] += 1
        while at <= until:
            found[at, language][2] += 1
            at += HOUR
    assert_same_rows(spark_rows(sessions.session_activity_hourly(spark, root)), [(*k, *v) for k, v in found.items()])


@pytest.mark.parametrize("limit_hours", [24, 0.5])
def test_cart_abandonment(spark, root, limit_hours):
    movies = {r["movie_id"] for r in catalog.latest_catalog(spark, root).collect()}
    filled = {r["cart_id"]: r for r in B.table(root, "stored_carts")}
    for row in sorted(B.land(root, CART_TOPIC), key=arrival):
        if row["cart_id"] is not None and row["item_id"] is not None:
            filled.setdefault(row["cart_id"], row)
    bought: dict = {}
    for row in B.land(root, CHECKOUT_TOPIC):
        if row["event_ts"] is not None:
            bought[row["cart_id"]] = min(bought.get(row["cart_id"], row["event_ts"]), row["event_ts"])
    totals = defaultdict(lambda: [0, 0])
    for cart, row in filled.items():
        added, item = B.parse_time(row["timestamp"], False), row["item_id"]
        if added is None or not (item.isascii() and item.isdigit()) or int(item) not in movies:
            continue
        totals[int(item), added.date()][0] += 1
        totals[int(item), added.date()][1] += cart not in bought or bought[cart] > added + limit_hours * HOUR
    assert_same_rows(spark_rows(sales.cart_abandonment(spark, root, limit_hours)),
                     [(*k, n, gone, gone / n) for k, (n, gone) in totals.items()])
