"""What customers do: activity per session, movies viewed together and trending movies.

An event belongs to the session of its user that it lies in, ends included.
That is the last session begun at or before it, unless it ended earlier, so
events find their session with the ordered scan of
``marquee.operators.ordered``: a very active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import running_max
from marquee.operators.sales import catalog_keys, movie_key
from marquee.session import materialize

BUCKET_SECONDS = 3600
TOP_K = 10
TRENDING_HOURS = 24

# Sessions with more movies than this don't list their pairs of movies (see ``also_viewed_movies``).
WIDE_SESSION = 1000

SESSION = ["user_id", "session_start", "session_end"]


def with_movie(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``rows`` with the movie_id that their item_id resolves to in the current catalog, else null."""
    keys = catalog_keys(latest).select("_movie_key", "movie_id")
    return rows.withColumn("_movie_key", movie_key(F.col("item_id"))).join(keys, "_movie_key", "left").drop("_movie_key")


def in_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The events that lie in a session, with session_start and session_end, and one row for each session itself.

    ``events`` have user_id and event_ts; a session's own row has null in all
    their other columns.
    """
    begun = sessions.select("user_id", F.col("session_start").alias("event_ts"), F.lit(0).alias("_order"),
                            F.struct("session_start", "session_end").alias("_begun"))
    timed = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).withColumn("_order", F.lit(1))
    both = materialize(begun.unionByName(timed, allowMissingColumns=True))     # the scan reads it twice
    hour = F.floor(F.unix_seconds("event_ts") / BUCKET_SECONDS)
    found = running_max(both, ["user_id"], ["event_ts", "_order"], "_begun", hour, "_session")
    inside = F.col("session_start").isNotNull() & (F.col("session_end").isNull() | (F.col("event_ts") <= F.col("session_end")))
    return found.select(*events.columns, "_session.*").where(inside)


def session_summary(views: DataFrame, cart_adds: DataFrame, checkouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per session: item views, movies viewed, cart adds, checkouts and the amount spent.

    ``views`` have the movie_id they resolve to or null, ``checkouts`` their
    purchase_amount or null where they can't be priced.
    """
    def tagged(rows: DataFrame, kind: str, *values: str) -> DataFrame:
        return rows.select("user_id", "event_ts", F.lit(kind).alias("kind"), *values)
    activity = (tagged(views, "view", "movie_id")
                .unionByName(tagged(cart_adds, "add"), allowMissingColumns=True)
                .unionByName(tagged(checkouts, "checkout", "purchase_amount"), allowMissingColumns=True))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return in_sessions(activity, sessions).groupBy(*SESSION).agg(
        count("view").alias("item_views"), F.count_distinct("movie_id").alias("movies_viewed"),
        count("add").alias("cart_adds"), count("checkout").alias("checkouts"),
        F.coalesce(F.sum(F.col("purchase_amount").cast("double")), F.lit(0.0)).alias("amount_spent"))


def _first_k(rows: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key with their rank; Spark drops later ones before the shuffle as well."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def also_viewed_movies(views: DataFrame, sessions: DataFrame, k: int = TOP_K,
                       wide_session: int = WIDE_SESSION) -> DataFrame:
    """For each movie the ``k`` others viewed in the most sessions together with it.

    Sessions list their pairs of movies, which are counted.  A session of more
    than ``wide_session`` movies (a crawler, or a session that never ended)
    would list too many.  Such sessions are few, and movies in the same ones
    share them with the same others, so these movies are compared as groups;
    the result is the same.
    """
    viewed = in_sessions(views.where(F.col("movie_id").isNotNull()).select("user_id", "event_ts", "movie_id"), sessions)
    session = ["user_id", "session_start"]
    viewed = materialize(viewed.where(F.col("movie_id").isNotNull()).select(*session, "movie_id").distinct())
    wide = materialize(viewed.groupBy(*session).agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > wide_session).select(*session))
    baskets = (viewed.join(wide, session, "left_anti").groupBy(*session)
               .agg(F.collect_list("movie_id").alias("movies")).where(F.size("movies") > 1))
    pairs = (baskets.select(F.explode("movies").alias("movie_id"), "movies")
             .select("movie_id", F.explode(F.filter("movies", lambda m: m > F.col("movie_id"))).alias("other_movie_id"))
             .groupBy("movie_id", "other_movie_id").agg(F.count(F.lit(1)).alias("sessions")))
    both_ways = F.explode(F.array(F.struct("movie_id", "other_movie_id"),
                                  F.struct(F.col("other_movie_id").alias("movie_id"), F.col("movie_id").alias("other_movie_id"))))
    pairs = pairs.select(both_ways.alias("pair"), "sessions").select("pair.*", "sessions")
    if not wide.isEmpty():
        pairs = _with_wide_sessions(pairs, viewed.join(wide, session), k)
    best = _first_k(pairs, "movie_id", [F.desc("sessions"), "other_movie_id"], k)
    return best.select("movie_id", "rank", "other_movie_id", "sessions")


def _with_wide_sessions(pairs: DataFrame, viewed: DataFrame, k: int) -> DataFrame:
    """``pairs`` with the wide sessions of ``viewed`` added, and every pair that these can bring into the first ``k``.

    A movie that shares only wide sessions with another is among the other's
    first ``k`` only if it is so by wide sessions alone.  Those are found for
    each set of wide sessions, from the smallest ids of every set.
    """
    sets = materialize(viewed.groupBy("movie_id").agg(
        F.sort_array(F.collect_set(F.struct("user_id", "session_start"))).alias("wide")))
    smallest = _first_k(sets, "wide", ["movie_id"], k + 1).select(F.col("wide").alias("other_wide"), "movie_id")
    distinct_sets = sets.select("wide").distinct()
    meeting = (distinct_sets.select("wide", F.explode("wide").alias("in"))
               .join(distinct_sets.select(F.col("wide").alias("other_wide"), F.explode("wide").alias("in")), "in")
               .select("wide", "other_wide").distinct())
    shared = F.size(F.array_intersect("wide", "other_wide"))
    likely = _first_k(meeting.join(smallest, "other_wide").withColumn("shared", shared),
                      "wide", [F.desc("shared"), "movie_id"], k + 1)
    added = (sets.join(likely.select("wide", F.col("movie_id").alias("other_movie_id")), "wide")
             .where(F.col("movie_id") != F.col("other_movie_id"))
             .select("movie_id", "other_movie_id", F.lit(0).cast("bigint").alias("sessions")))
    others = sets.select(F.col("movie_id").alias("other_movie_id"), F.col("wide").alias("other_wide"))
    return (pairs.unionByName(added).groupBy("movie_id", "other_movie_id").agg(F.sum("sessions").alias("sessions"))
            .join(sets, "movie_id", "left").join(others, "other_movie_id", "left")
            .select("movie_id", "other_movie_id",
                    (F.col("sessions") + F.when(F.col("wide").isNotNull() & F.col("other_wide").isNotNull(), shared)
                     .otherwise(0)).alias("sessions")))


def trending_movies(views: DataFrame, k: int = TOP_K, hours: int = TRENDING_HOURS) -> DataFrame:
    """At every full hour the ``k`` movies that most users viewed in the ``hours`` before it.

    A view counts at the next ``hours`` full hours.  A user's views of a movie
    are joined into unbroken spells of such hours, and only the begin and end
    of a spell are counted, not a row for every hour in it.
    """
    seen = (views.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id", F.floor(F.unix_seconds("event_ts") / 3600).alias("hour")).distinct())
    of_user = Window.partitionBy("user_id", "movie_id").orderBy("hour")
    apart = lambda gap: F.coalesce(gap > hours, F.lit(True))
    spells = seen.select("movie_id", "hour", apart(F.col("hour") - F.lag("hour").over(of_user)).alias("begins"),
                         apart(F.lead("hour").over(of_user) - F.col("hour")).alias("ends"))
    marks = F.array(F.when(F.col("begins"), F.struct((F.col("hour") + 1).alias("at"), F.lit(1).alias("change"))),
                    F.when(F.col("ends"), F.struct((F.col("hour") + 1 + hours).alias("at"), F.lit(-1).alias("change"))))
    changes = (spells.select("movie_id", F.explode(F.array_compact(marks)).alias("mark"))
               .groupBy("movie_id", "mark.at").agg(F.sum("mark.change").alias("change")))
    of_movie = Window.partitionBy("movie_id").orderBy("at")
    steps = changes.select("movie_id", "at", F.sum("change").over(of_movie).alias("viewers"),
                           (F.lead("at").over(of_movie) - 1).alias("until")).where(F.col("viewers") > 0)
    hourly = steps.select("movie_id", "viewers", F.explode(F.sequence("at", "until")).alias("at"))
    best = _first_k(hourly, "at", [F.desc("viewers"), "movie_id"], k)
    return best.select(F.timestamp_seconds(F.col("at") * 3600).alias("at"), "rank", "movie_id", "viewers")
