"""Jobs deriving sign-in sessions and their metrics from the sign-in and sign-out topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import landing as L
from marquee.operators import sessions as N
from marquee.operators.users import first_registrations
from marquee.plans.landing import _inputs


def session_events(spark: SparkSession, root: str) -> DataFrame:
    messages, subjects = _inputs(spark, root, [L.SIGN_IN_TOPIC, L.SIGN_OUT_TOPIC])
    # A repeated sign-in or sign-out changes no session, so copies need no removal.
    return N.session_events(L.land_topic(messages, subjects, L.SIGN_IN_TOPIC, dedupe=False, only=["user_id"]),
                            L.land_topic(messages, subjects, L.SIGN_OUT_TOPIC, dedupe=False, only=["user_id"]))


def pair_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sign-ins and sign-outs paired into sessions."""
    return N.pair_sessions(session_events(spark, root))


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions open at every 15-minute reporting instant of the span."""
    return N.active_sessions(pair_sessions(spark, root))


def session_activity_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Sessions started, closed and active per hour and the language their user first registered with."""
    messages, subjects = _inputs(spark, root, [L.REGISTRATION_TOPIC])
    registrations = L.land_topic(messages, subjects, L.REGISTRATION_TOPIC, extra=("timestamp",), dedupe=False,
                                 only=["user_id", "preferred_language"])
    return N.session_activity_hourly(pair_sessions(spark, root),
                                     first_registrations(registrations, "preferred_language"))


def avg_session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean length in seconds of closed sessions."""
    return N.avg_session_duration(pair_sessions(spark, root))
