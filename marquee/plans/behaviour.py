"""Jobs about what customers do: session summaries, movies viewed together and trending movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import behaviour as B
from marquee.operators import catalog as C
from marquee.operators import landing as L
from marquee.operators import sales as S
from marquee.operators import sessions as N
from marquee.plans.landing import _inputs
from marquee.session import materialize
from marquee.sources.tables import read_table


def _events(spark: SparkSession, root: str, topics: list[str], fields: list[str], dedupe: bool) -> dict[str, DataFrame]:
    """Decoded events per topic; the topics are decoded together and once."""
    messages, subjects = _inputs(spark, root, topics)
    events = materialize(L.conform_user_events(messages.where(F.col("topic").isin(topics)), subjects,
                                               fields=fields, extra=("timestamp",), dedupe=dedupe))
    return {topic: events.where(F.col("topic") == topic) for topic in topics}


def _sessions(events: dict[str, DataFrame]) -> DataFrame:
    return N.pair_sessions(N.session_events(events[L.SIGN_IN_TOPIC], events[L.SIGN_OUT_TOPIC]))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each customer did in each session, from views to spending."""
    events = _events(spark, root, L.USER_TOPICS[1:], ["user_id", "item_id", "cart_id"], dedupe=True)
    latest = materialize(C.latest_catalog(read_table(spark, root, "catalog_lines")))   # views and checkouts both read it
    cart_table = S.carts(read_table(spark, root, "stored_carts"), events[L.CART_TOPIC])
    return B.session_summary(B.with_movie(events[L.ITEM_VIEW_TOPIC], latest), events[L.CART_TOPIC],
                             S.resolve_checkouts(events[L.CHECKOUT_TOPIC], cart_table, latest), _sessions(events))


def also_viewed_movies(spark: SparkSession, root: str, k: int = B.TOP_K) -> DataFrame:
    """For each movie the ``k`` movies most often viewed in the same session, for recommendations."""
    # Neither sessions nor the set of movies in one change when a record is repeated.
    events = _events(spark, root, [L.SIGN_IN_TOPIC, L.SIGN_OUT_TOPIC, L.ITEM_VIEW_TOPIC], ["user_id", "item_id"], dedupe=False)
    views = B.with_movie(events[L.ITEM_VIEW_TOPIC], C.latest_catalog(read_table(spark, root, "catalog_lines")))
    return B.also_viewed_movies(views, _sessions(events), k)


def trending_movies(spark: SparkSession, root: str, k: int = B.TOP_K) -> DataFrame:
    """For every hour the ``k`` movies that most users viewed in the 24 hours before it."""
    messages, subjects = _inputs(spark, root, [L.ITEM_VIEW_TOPIC])
    # Users are counted once, so copies need no removal.
    views = L.land_topic(messages, subjects, L.ITEM_VIEW_TOPIC, dedupe=False, only=["user_id", "item_id"])
    return B.trending_movies(B.with_movie(views, C.latest_catalog(read_table(spark, root, "catalog_lines"))), k)
