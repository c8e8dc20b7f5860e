"""Jobs about customers: segments, profiles and how many come back after registering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import landing as L
from marquee.operators import sales as S
from marquee.operators import segments as G
from marquee.plans.landing import _inputs
from marquee.session import materialize
from marquee.sources.tables import read_table


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Profile and segment per user from the six user topics and the stored users."""
    messages, subjects = _inputs(spark, root, L.USER_TOPICS)
    conformed = L.conform_user_events(messages, subjects,
                                      fields=["user_id", "age", "preferred_language"])
    return G.customer_segments(conformed, read_table(spark, root, "stored_users"))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Registration details, activity counts, spending and last activity of every user."""
    messages, subjects = _inputs(spark, root, L.USER_TOPICS)
    # Decoded once for the activity counts, the checkouts and their carts.
    events = materialize(L.conform_user_events(
        messages, subjects, fields=["user_id", "age", "preferred_language", "item_id", "cart_id"], extra=("timestamp",)))
    adds = events.where(F.col("topic") == L.CART_TOPIC)
    priced = S.price_checkouts(events.where(F.col("topic") == L.CHECKOUT_TOPIC),
                               S.carts(read_table(spark, root, "stored_carts"), adds),
                               C.latest_catalog(read_table(spark, root, "catalog_lines")))
    return G.customer_profiles(events, read_table(spark, root, "stored_users"), priced)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each registration week's users who are active in the weeks after it."""
    messages, subjects = _inputs(spark, root, L.USER_TOPICS)
    # Copies of a record change no minimum, maximum or set of users.
    return G.retention_cohorts(L.conform_user_events(messages, subjects, fields=["user_id"], dedupe=False))
