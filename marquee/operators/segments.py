"""Customer segments from registrations and activity.

Each user gets an activity profile (sign-ins, item views, cart adds,
checkouts, first and last activity) and registration attributes (age and
language from the latest registration event, else the stored user row).
Segments are assigned by transparent rules, first match wins:

* ``loyal_buyer``: at least ``LOYAL_CHECKOUTS`` checkouts;
* ``buyer``: at least one checkout;
* ``cart_abandoner``: cart adds but no checkout;
* ``browser``: item views but no cart add;
* ``signed_in_only``: sign-in or sign-out activity only;
* ``registered_inactive``: registered or stored, with no activity.

``lapsed`` marks users whose last activity is more than ``LAPSED_DAYS`` before
the latest activity of anyone.  All steps are per-user aggregations that
combine partial results on the map side (a very active user costs one row per
task) and joins of one-row-per-user tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.operators.landing import (CART_TOPIC, CHECKOUT_TOPIC, ITEM_VIEW_TOPIC,
                                       REGISTRATION_TOPIC, SIGN_IN_TOPIC, SIGN_OUT_TOPIC)

LOYAL_CHECKOUTS = 3
LAPSED_DAYS = 7


def activity_profiles(conformed: DataFrame) -> DataFrame:
    """Per user: counts per event kind and first/last activity time (decoded rows with a user)."""
    rows = conformed.where(F.col("user_id").isNotNull())
    topic = F.col("topic")

    def n(cond):
        return F.count(F.when(cond, 1))
    activity = topic != REGISTRATION_TOPIC
    return rows.groupBy("user_id").agg(
        n(topic == REGISTRATION_TOPIC).alias("registrations"),
        n(topic.isin(SIGN_IN_TOPIC, SIGN_OUT_TOPIC)).alias("sign_ins_outs"),
        n(topic == ITEM_VIEW_TOPIC).alias("views"),
        n(topic == CART_TOPIC).alias("cart_adds"),
        n(topic == CHECKOUT_TOPIC).alias("checkouts"),
        F.min(F.when(activity, F.col("event_ts"))).alias("first_active"),
        F.max(F.when(activity, F.col("event_ts"))).alias("last_active"),
        F.max_by(F.struct("age", "preferred_language"),
                 F.when(topic == REGISTRATION_TOPIC, F.col("event_ts"))).alias("_reg"),
    )


def customer_profiles(events: DataFrame, stored_users: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per user of ``events`` or ``stored_users``: details, activity counts, spending, last activity.

    ``events`` are conformed user events with broker_timestamp.  Age and
    language are those of the stored user, nulls included, else of the user's
    earliest registration record.  ``priced`` are priced checkouts; their
    amounts count for the user who checked out.
    """
    topic = F.col("topic")
    counted = {"sign_ins": SIGN_IN_TOPIC, "item_views": ITEM_VIEW_TOPIC, "cart_adds": CART_TOPIC,
               "checkouts": CHECKOUT_TOPIC}
    details = F.struct("age", "preferred_language")
    arrival = F.when(topic == REGISTRATION_TOPIC, F.struct("broker_timestamp", "partition", "offset"))
    activity = (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *(F.count(F.when(topic == t, 1)).alias(name) for name, t in counted.items()),
        F.max("event_ts").alias("last_seen"), F.min_by(details, arrival).alias("_registered")))
    stored = stored_users.select("user_id", details.alias("_stored"))
    spent = (priced.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.sum(F.col("purchase_amount").cast("double")).alias("amount_spent")))
    known = F.coalesce("_stored", "_registered")
    return (activity.join(stored, "user_id", "full").join(spent, "user_id", "left")
            .select("user_id", known["age"].alias("age"), known["preferred_language"].alias("preferred_language"),
                    *(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in counted),
                    F.coalesce("amount_spent", F.lit(0.0)).alias("amount_spent"), "last_seen"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each registration week who are active in the weeks from it on.

    ``events`` are conformed user events.  They are first reduced to one row
    per user and week with the earliest registration and the latest activity,
    which is all that tells whether a user was active after registering.
    """
    topic = F.col("topic")
    week = F.to_date(F.date_trunc("week", "event_ts"))
    weekly = materialize(
        events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", week.alias("week"))
        .agg(F.min(F.when(topic == REGISTRATION_TOPIC, F.col("event_ts"))).alias("registered_at"),
             F.max(F.when(topic != REGISTRATION_TOPIC, F.col("event_ts"))).alias("last_active")))
    users = (weekly.where(F.col("registered_at").isNotNull())
             .groupBy("user_id").agg(F.min("registered_at").alias("joined_at"))
             .withColumn("cohort_week", F.to_date(F.date_trunc("week", "joined_at"))))
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    back = (weekly.join(users, "user_id").where(F.col("last_active") >= F.col("joined_at"))
            .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
            .agg(F.count(F.lit(1)).alias("active_users")))
    first_week = cohorts.select("cohort_week", F.lit(0).alias("weeks_since"), F.lit(0).cast("bigint").alias("active_users"))
    return (back.unionByName(first_week).groupBy("cohort_week", "weeks_since")
            .agg(F.max("active_users").alias("active_users")).join(cohorts, "cohort_week")
            .select("cohort_week", "weeks_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def customer_segments(conformed: DataFrame, stored_users: DataFrame) -> DataFrame:
    """One row per known user (active, registered or stored) with profile and segment."""
    # One row per user, read twice below (the rows and the latest activity of anyone).
    profiles = materialize(activity_profiles(conformed))
    stored = stored_users.select("user_id", F.col("age").alias("_s_age"),
                                 F.col("preferred_language").alias("_s_lang"),
                                 F.lit(True).alias("_stored"))
    j = profiles.join(stored, "user_id", "full")
    counts = ["registrations", "sign_ins_outs", "views", "cart_adds", "checkouts"]
    j = j.select("user_id", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
                 "first_active", "last_active",
                 F.coalesce(F.col("_reg.age"), F.col("_s_age")).alias("age"),
                 F.coalesce(F.col("_reg.preferred_language"), F.col("_s_lang")).alias("preferred_language"),
                 ((F.col("registrations") > 0) | F.col("_stored").isNotNull()).alias("registered"))
    # The latest activity of anyone: one aggregate value, computed once.
    horizon = profiles.agg(F.max("last_active")).collect()[0][0]
    segment = (F.when(F.col("checkouts") >= LOYAL_CHECKOUTS, "loyal_buyer")
               .when(F.col("checkouts") > 0, "buyer")
               .when(F.col("cart_adds") > 0, "cart_abandoner")
               .when(F.col("views") > 0, "browser")
               .when(F.col("sign_ins_outs") > 0, "signed_in_only")
               .otherwise("registered_inactive"))
    lapsed = F.col("last_active").isNull()
    if horizon is not None:
        lapsed = lapsed | (F.col("last_active") < F.lit(horizon) - F.expr(f"INTERVAL {LAPSED_DAYS} DAYS"))
    return j.select("user_id", "registered", "age", "preferred_language", *counts,
                    "first_active", "last_active", segment.alias("segment"), lapsed.alias("lapsed"))
