"""Sign-in sessions: pairing events into sessions, active counts and average length.

Rules.  Per user, events are taken by event time, a sign-in before a sign-out
at the same time.  A sign-in opens a session unless one is open; a sign-out
closes the open session and is otherwise ignored.  So whether a session is
open after an event depends only on that event's kind, and:

* a sign-in starts a session exactly when the user's previous event is not a
  sign-in (none, or a sign-out);
* a sign-out ends a session exactly when the previous event is a sign-in;
* starts and ends alternate, so a session's end is the next such boundary
  event after its start, when that is an end.

Both steps need only the neighbouring event, found with the bucketed ordered
scans of ``marquee.operators.ordered`` so a very active user is spread over
many tasks (one per hour of its events).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import next_value, previous_value
from marquee.session import materialize

SIGN_IN, SIGN_OUT = 0, 1
BUCKET_SECONDS = 3600
REPORT_EVERY_SECONDS = 900


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def session_events(sign_ins: DataFrame, sign_outs: DataFrame) -> DataFrame:
    """Sign-in and sign-out rows with a user and a time, tagged by kind."""
    def pick(df: DataFrame, kind: int) -> DataFrame:
        return (df.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
                .select("user_id", "event_ts", F.lit(kind).alias("kind")))
    return pick(sign_ins, SIGN_IN).unionByName(pick(sign_outs, SIGN_OUT))


def pair_sessions(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per session: user_id, session_start and session_end (null while open)."""
    keys, order = ["user_id"], ["event_ts", "kind"]
    bucket = _bucket(F.col("event_ts"), bucket_seconds)
    # Each ordered scan reads its input twice (rows and per-bucket summary), so
    # the decoded events and the boundary events are computed once each.
    events = materialize(events.select("user_id", "event_ts", "kind"))
    ev = previous_value(events, keys, order, "kind", bucket, "prev_kind")
    boundary = (((F.col("kind") == SIGN_IN) & (F.col("prev_kind").isNull() | (F.col("prev_kind") == SIGN_OUT)))
                | ((F.col("kind") == SIGN_OUT) & (F.col("prev_kind") == SIGN_IN)))
    bounds = materialize(ev.where(boundary).select("user_id", "event_ts", "kind",
                                                   F.struct("event_ts", "kind").alias("at")))
    paired = next_value(bounds, keys, order, "at", bucket, "next_at")
    end = F.when(F.col("next_at.kind") == SIGN_OUT, F.col("next_at.event_ts"))
    return (paired.where(F.col("kind") == SIGN_IN)
            .select("user_id", F.col("event_ts").alias("session_start"), end.alias("session_end")))


def ceil_to(ts: Column, seconds: int) -> Column:
    secs = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(F.ceil(secs / step).cast("bigint") * step)


def active_session_metrics(sessions: DataFrame, every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """Sessions open at each reporting instant and their mean age in seconds, instants without any included.

    A session is active at t when start <= t < end (or it has no end), so it
    adds itself from the first instant at or after its start and is taken off
    at the first instant at or after its end.  The changes are summed per
    instant on the executors; the running sums then run over the instant
    table, whose size is bounded by the time span (one row per reporting
    instant), not by the number of sessions.
    """
    sessions = materialize(sessions.select("session_start", "session_end"))
    begun = F.unix_micros("session_start").cast("decimal(38,0)")
    starts = sessions.select(ceil_to(F.col("session_start"), every_seconds).alias("at"),
                             F.lit(1).alias("d"), begun.alias("begun"))
    ends = (sessions.where(F.col("session_end").isNotNull())
            .select(ceil_to(F.col("session_end"), every_seconds).alias("at"), F.lit(-1).alias("d"),
                    (-begun).alias("begun")))
    deltas = starts.unionByName(ends).groupBy("at").agg(F.sum("d").alias("d"), F.sum("begun").alias("begun"))
    span = sessions.agg(F.min("session_start").alias("lo"),
                        F.greatest(F.max("session_start"), F.max("session_end")).alias("hi"))
    instants = (span.where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence(ceil_to(F.col("lo"), every_seconds),
                                             ceil_to(F.col("hi"), every_seconds),
                                             F.expr(f"INTERVAL {every_seconds} SECONDS"))).alias("at")))
    w = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = instants.join(deltas, "at", "left").select(
        "at", F.coalesce(F.sum("d").over(w), F.lit(0)).cast("bigint").alias("active_sessions"),
        F.sum("begun").over(w).alias("begun"))
    age = F.unix_micros("at") * F.col("active_sessions").cast("decimal(10,0)") - F.col("begun")
    return open_now.select("at", "active_sessions", F.when(
        F.col("active_sessions") > 0, age.cast("double") / F.col("active_sessions") / 1_000_000).alias("avg_active_seconds"))


def active_sessions(sessions: DataFrame, every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """Sessions open at each reporting instant, zero instants included."""
    return active_session_metrics(sessions, every_seconds).select("at", "active_sessions")


def session_activity_hourly(sessions: DataFrame, languages: DataFrame) -> DataFrame:
    """Sessions started, closed and active per UTC hour and preferred language, hours without any left out.

    ``languages`` has one preferred_language per user_id; a user it lacks has
    none.  Sessions are counted per hour of their start and end first.  The
    running counts then go over one row per language and hour with a change,
    and the quiet hours up to the next change repeat what is open.
    """
    known = sessions.join(languages, "user_id", "left")
    hour = lambda ts: F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
    marks = known.select("preferred_language", F.explode(F.array(
        F.struct(hour(F.col("session_start")).alias("hour_start"), F.lit(1).alias("started"), F.lit(0).alias("closed")),
        F.struct(hour(F.col("session_end")).alias("hour_start"), F.lit(0).alias("started"), F.lit(1).alias("closed"))
    )).alias("m")).select("preferred_language", "m.*").where(F.col("hour_start").isNotNull())
    changes = materialize(marks.groupBy("preferred_language", "hour_start")
                          .agg(F.sum("started").alias("started"), F.sum("closed").alias("closed")))
    last_hour = changes.agg(F.unix_seconds(F.max("hour_start"))).first()[0]
    order = Window.partitionBy("preferred_language").orderBy("hour_start")
    open_after = F.sum(F.col("started") - F.col("closed")).over(order)
    rows = changes.withColumns({"open_after": open_after, "next_change": F.lead("hour_start").over(order)})
    an_hour = F.expr("INTERVAL 1 HOUR")
    quiet_until = F.coalesce(F.col("next_change") - an_hour, F.timestamp_seconds(F.lit(last_hour).cast("long")))
    until = F.when(F.col("open_after") > 0, quiet_until).otherwise(F.col("hour_start"))
    at_change = F.col("place") == 0
    return (rows.select("preferred_language", "started", "closed", "open_after",
                        F.posexplode(F.sequence("hour_start", until, an_hour)).alias("place", "hour_start"))
            .select("hour_start", "preferred_language",
                    *(F.when(at_change, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("started", "closed")),
                    (F.col("open_after") + F.when(at_change, F.col("closed")).otherwise(0)).cast("bigint").alias("active")))


def avg_session_duration(sessions: DataFrame) -> DataFrame:
    """Number of closed sessions and their mean length in seconds (null when none)."""
    closed = sessions.where(F.col("session_end").isNotNull())
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    return closed.agg(F.count(F.lit(1)).alias("sessions"),
                      (F.avg(micros) / 1_000_000).alias("avg_seconds"))
