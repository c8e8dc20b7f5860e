"""Sign-ups and stored keyed tables: registration events, validation, new users and carts.

Uniqueness rules of the stored tables are set-based: the first submission per
user wins (``min_by``, aggregated map-side so a user who submits thousands of
times costs one row per task), and rows whose key is already stored are removed
with a left anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import INVALID_EMAIL, iso_event_time, mask_email
from marquee.operators.events import shape_events
from marquee.operators.landing import REGISTRATION_TOPIC

# Accepted values of preferred_language, exactly as typed.
LANGUAGES = ["English", "Spanish", "French", "German", "Chinese"]
MIN_AGE, MAX_AGE = 18, 70


def registration_events(signups: DataFrame) -> DataFrame:
    """Registration event rows for sign-ups, with a masked email and ISO time text."""
    return shape_events(signups, REGISTRATION_TOPIC, time_col="submitted_at", keep=("signup_id",))


def signup_violations(signups: DataFrame) -> DataFrame:
    """Sign-ups that break the registration contract, with the first reason."""
    null_field = (F.col("user_id").isNull() | F.col("email").isNull() | F.col("age").isNull()
                  | F.col("preferred_language").isNull())
    reason = (F.when(null_field, "null_field")
              .when(mask_email(F.col("email")) == INVALID_EMAIL, "invalid_email")
              .when((F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE), "age_out_of_range")
              .when(~F.col("preferred_language").isin(LANGUAGES), "unknown_language"))
    return (signups.select("signup_id", "user_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def new_users(signups: DataFrame, stored_users: DataFrame) -> DataFrame:
    """First submission of each user id not yet stored, shaped as a stored user row."""
    first = (signups.where(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.min_by(F.struct("age", "email", "preferred_language", "submitted_at"),
                           F.struct("submitted_at", "signup_id")).alias("_s")))
    fresh = first.join(stored_users.select("user_id"), "user_id", "left_anti")
    return fresh.select("user_id", F.col("_s.age").alias("age"),
                        mask_email(F.col("_s.email")).alias("masked_email"),
                        F.col("_s.preferred_language").alias("preferred_language"),
                        iso_event_time(F.col("_s.submitted_at")).alias("timestamp"))


def first_registrations(registrations: DataFrame, *columns: str) -> DataFrame:
    """user_id with ``columns`` of the user's earliest registration record, nulls kept.

    Rows carry broker_timestamp, partition and offset, which order them.
    """
    first = F.min_by(F.struct(*columns), F.struct("broker_timestamp", "partition", "offset"))
    return (registrations.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(first.alias("_first")).select("user_id", "_first.*"))


CART_FIELDS = ["user_id", "event_name", "timestamp", "item_id", "cart_id"]


def cart_statuses(cart_adds: DataFrame, stored_carts: DataFrame) -> DataFrame:
    """Status of every add-to-cart record: null_field, duplicate_cart or inserted.

    Records are ordered by broker time, partition and offset.  The earliest
    complete record per cart id is found with ``min`` over that order key
    (map-side partial aggregation); it is inserted unless the cart id is
    already stored.
    """
    order = F.struct("broker_timestamp", "partition", "offset")
    any_null = F.lit(False)
    for f in CART_FIELDS:
        any_null = any_null | F.col(f).isNull()
    rows = cart_adds.withColumn("_complete", ~any_null).withColumn("_order", order)
    firsts = (rows.where("_complete").groupBy("cart_id").agg(F.min("_order").alias("_first")))
    stored = stored_carts.select("cart_id", F.lit(True).alias("_stored"))
    j = (rows.join(firsts, "cart_id", "left").join(stored, "cart_id", "left"))
    status = (F.when(~F.col("_complete"), "null_field")
              .when(F.col("_stored").isNotNull() | (F.col("_order") != F.col("_first")), "duplicate_cart")
              .otherwise("inserted"))
    return j.select("partition", "offset", "cart_id", "user_id", "event_name", "timestamp",
                    "item_id", status.alias("status"))
