"""Session summaries, movies viewed together and trending movies, against record-by-record versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import permutations

import pytest

import bruteforce as B
from compare import assert_same_rows, spark_rows
from marquee.operators import behaviour as operators
from marquee.operators.landing import CART_TOPIC, CHECKOUT_TOPIC, ITEM_VIEW_TOPIC
from marquee.plans import behaviour, catalog, sales

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def session_of(root: str):
    """A function giving the session that a row lies in, or None."""
    of_user = defaultdict(list)
    for user, start, end in B.sessions(root):
        of_user[user].append((user, start, end))

    def find(row) -> tuple | None:
        ts = row["event_ts"]
        found = [s for s in of_user.get(row["user_id"], []) if ts is not None and s[1] <= ts and (s[2] is None or ts <= s[2])]
        assert len(found) <= 1
        return found[0] if found else None
    return find


def views_with_movie(spark, root: str):
    movies = {r["movie_id"] for r in catalog.latest_catalog(spark, root).collect()}
    for row in B.land(root, ITEM_VIEW_TOPIC):
        item = row["item_id"] or ""
        yield row, int(item) if item.isascii() and item.isdigit() and int(item) in movies else None


def best_others(baskets, k: int) -> list[tuple]:
    """movie, rank, other movie and the number of baskets with both."""
    together = Counter(pair for movies in baskets for pair in permutations(set(movies), 2))
    others = defaultdict(list)
    for (movie, other), n in together.items():
        others[movie].append((-n, other))
    return [(movie, rank, other, -n) for movie, found in others.items() for rank, (n, other) in enumerate(sorted(found)[:k], 1)]


def test_session_summary(spark, root):
    find = session_of(root)
    found = {s: [0, set(), 0, 0, 0.0] for s in B.sessions(root)}
    for row, movie in views_with_movie(spark, root):
        if session := find(row):
            found[session][0] += 1
            found[session][1] |= {movie} - {None}
    for place, topic in ((2, CART_TOPIC), (3, CHECKOUT_TOPIC)):
        for row in B.land(root, topic):
            if session := find(row):
                found[session][place] += 1
    for row in sales.price_checkouts(spark, root).collect():
        if session := find(row):
            found[session][4] += row["purchase_amount"]
    expected = [(*s, views, len(movies), adds, checkouts, spent) for s, (views, movies, adds, checkouts, spent) in found.items()]
    assert sum(row[4] for row in expected) > 0
    assert_same_rows(spark_rows(behaviour.session_summary(spark, root)), expected, digits=2)


def test_also_viewed_movies(spark, root):
    find, baskets = session_of(root), defaultdict(set)
    for row, movie in views_with_movie(spark, root):
        session = find(row)
        if session and movie is not None:
            baskets[session].add(movie)
    assert_same_rows(spark_rows(behaviour.also_viewed_movies(spark, root, 3)), best_others(baskets.values(), 3))


@pytest.mark.parametrize("wide_session", [1, 3, 4, 100])
def test_wide_sessions_count_like_others(spark, wide_session):
    baskets = [range(1, 12), range(6, 18), [1, 17, 18], [3, 4], [3, 4, 9, 10], [2], [16, 17], [5, 16], range(8, 13)]
    noon = dt.datetime(2025, 3, 3, 12)
    sessions = spark.createDataFrame([(user, noon, None) for user in range(len(baskets))],
                                     "user_id long, session_start timestamp, session_end timestamp")
    views = spark.createDataFrame([(user, noon + HOUR, movie) for user, movies in enumerate(baskets) for movie in [*movies] * 2]
                                  + [(0, noon - HOUR, 18), (None, noon, 1), (1, None, 1), (2, noon, None)],
                                  "user_id long, event_ts timestamp, movie_id int")
    found = operators.also_viewed_movies(views, sessions, 4, wide_session)
    assert_same_rows(spark_rows(found), best_others(baskets, 4))


def trending(views, k: int) -> list[tuple]:
    """``views`` are (user, time, movie)."""
    viewers = defaultdict(lambda: defaultdict(set))
    for user, ts, movie in views:
        for ahead in range(1, 25):
            viewers[B.floor_to(ts, 3600) + ahead * HOUR][movie].add(user)
    return [(at, rank, movie, -n) for at, movies in viewers.items()
            for rank, (n, movie) in enumerate(sorted((-len(users), movie) for movie, users in movies.items())[:k], 1)]


def test_trending_movies(spark, root):
    views = [(row["user_id"], row["event_ts"], movie) for row, movie in views_with_movie(spark, root)
             if movie is not None and row["user_id"] is not None and row["event_ts"] is not None]
    assert_same_rows(spark_rows(behaviour.trending_movies(spark, root)), trending(views, 10))


def test_trending_spells_at_their_limits(spark):
    start = dt.datetime(2025, 3, 3)
    views = [(1, start, 7), (1, start + 24 * HOUR, 7), (2, start + HOUR, 7), (2, start + 26 * HOUR, 7), (1, start, 8), (1, start, 8)]
    rows = spark.createDataFrame([*views, (None, start, 7), (3, None, 7), (3, start, None)],
                                 "user_id long, event_ts timestamp, movie_id int")
    assert_same_rows(spark_rows(operators.trending_movies(rows, 2)), trending(views, 2))
