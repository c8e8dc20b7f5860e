"""Carts, priced checkouts, sales per movie and catalog references.

A checkout names a cart; a cart holds one item id (text); an item resolves to
a movie when it is digits only and its number is a movie of the current
catalog.  All joins here are equi-joins left to Spark's planner: with adaptive
execution a small side is broadcast after its size is measured, and a hot
movie or cart on the large side is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import ISO_EVENT_TIME, parse_utc_time

DIGITS = r"^[0-9]+\z"


def movie_key(item_id: Column) -> Column:
    """Canonical decimal text of a digits-only item id (leading zeros removed); null otherwise.

    Comparing text keeps ids of any length exact, with no numeric overflow.
    """
    return F.when(item_id.rlike(DIGITS), F.regexp_replace(item_id, "^0+(?=[0-9])", ""))


def carts(stored_carts: DataFrame, cart_adds: DataFrame, columns: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """cart_id with ``columns`` of its one row: a stored cart wins, else the earliest cart-add record.

    ``cart_adds`` rows carry broker_timestamp, partition and offset; the
    earliest per cart is found with ``min_by`` (map-side partial aggregation).
    """
    stored = stored_carts.select("cart_id", *columns)
    adds = (cart_adds.where(F.col("cart_id").isNotNull() & F.col("item_id").isNotNull())
            .groupBy("cart_id")
            .agg(F.min_by(F.struct(*columns), F.struct("broker_timestamp", "partition", "offset")).alias("_cart"))
            .select("cart_id", "_cart.*"))
    return stored.unionByName(adds.join(stored.select("cart_id"), "cart_id", "left_anti"))


def catalog_keys(latest: DataFrame) -> DataFrame:
    """movie_id, its decimal text and price from the current catalog."""
    return latest.select(F.col("movie_id").cast("string").alias("_movie_key"), "movie_id",
                         F.col("parsed_price").alias("purchase_amount"))


def resolve_checkouts(checkouts: DataFrame, cart_table: DataFrame, latest: DataFrame) -> DataFrame:
    """Every checkout with its cart's item, the movie it resolves to and a reason when it does not."""
    c = checkouts.select("partition", "offset", "user_id", "cart_id", "event_ts",
                         *(["payment_method"] if "payment_method" in checkouts.columns else []))
    with_cart = c.join(cart_table.select("cart_id", F.lit(True).alias("_has_cart"),
                                         F.col("item_id").alias("_item")), "cart_id", "left")
    with_key = with_cart.withColumn("_movie_key", movie_key(F.col("_item")))
    resolved = with_key.join(catalog_keys(latest), "_movie_key", "left")
    reason = (F.when(F.col("_has_cart").isNull(), "no_cart")
              .when(F.col("_movie_key").isNull(), "bad_item")
              .when(F.col("movie_id").isNull(), "no_movie"))
    return resolved.withColumn("reason", reason)


def price_checkouts(checkouts: DataFrame, cart_table: DataFrame, latest: DataFrame) -> DataFrame:
    """Checkouts with the movie and purchase amount of their cart's item."""
    r = resolve_checkouts(checkouts, cart_table, latest)
    return (r.where(F.col("reason").isNull())
            .select("partition", "offset", "user_id", "cart_id", "movie_id", "purchase_amount", "event_ts"))


def checkout_prices_at_sale(priced: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Priced checkouts with the list price in force when they happened, and the catalog file that set it.

    ``deliveries`` has a movie's price in each catalog file that lists it.  A
    movie's deliveries are gathered into one short sorted list (a row per file
    over the years), and each checkout takes the last entry at or before its
    event time: no window over a movie's checkouts, however many it has.
    Price and file are null where no delivery came by then.
    """
    entry = F.struct("file_time", "file_name", "parsed_price")
    history = deliveries.groupBy("movie_id").agg(F.collect_list(entry).alias("_prices"))
    in_force = F.array_max(F.filter("_prices", lambda p: p["file_time"] <= F.col("event_ts")))
    return (priced.join(history, "movie_id", "left").withColumn("_price", in_force)
            .select("partition", "offset", "movie_id", "event_ts", F.col("_price.parsed_price").alias("purchase_amount"),
                    F.col("_price.file_name").alias("file_name")))


def unmatched_checkouts(checkouts: DataFrame, cart_table: DataFrame, latest: DataFrame) -> DataFrame:
    """Checkouts that cannot be priced, with the first reason: no_cart, bad_item, no_movie."""
    r = resolve_checkouts(checkouts, cart_table, latest)
    return r.where(F.col("reason").isNotNull()).select("partition", "offset", "cart_id", "reason")


def checkout_sales(priced: DataFrame) -> DataFrame:
    """Total purchase amount (DOUBLE) and number of checkouts per movie."""
    return (priced.groupBy("movie_id")
            .agg(F.sum(F.col("purchase_amount").cast("double")).alias("total_sales"),
                 F.count(F.lit(1)).alias("checkouts")))


def orphan_item_refs(item_views: DataFrame, cart_adds: DataFrame, latest: DataFrame) -> DataFrame:
    """Item ids of views and cart adds that resolve to no catalog movie, with counts of each.

    Rows are counted per item id first (a partial aggregation), so the
    resolution join sees one row per distinct id.
    """
    views = (item_views.where(F.col("item_id").isNotNull())
             .select("item_id", F.lit(1).alias("v"), F.lit(0).alias("c")))
    adds = (cart_adds.where(F.col("item_id").isNotNull())
            .select("item_id", F.lit(0).alias("v"), F.lit(1).alias("c")))
    counts = (views.unionByName(adds).groupBy("item_id")
              .agg(F.sum("v").cast("bigint").alias("views"), F.sum("c").cast("bigint").alias("cart_adds")))
    keys = latest.select(F.col("movie_id").cast("string").alias("_movie_key")).distinct()
    with_key = counts.withColumn("_movie_key", movie_key(F.col("item_id")))
    resolved = with_key.join(keys.withColumn("_found", F.lit(True)), "_movie_key", "left")
    return resolved.where(F.col("_found").isNull()).select("item_id", "views", "cart_adds")


def catalog_topic_latest(catalog_events: DataFrame) -> DataFrame:
    """Latest published catalog event per movie (broker time, then partition, offset)."""
    pick = F.max_by(F.struct("title", "parsed_price", "event_time"),
                    F.struct("broker_timestamp", "partition", "offset"))
    return (catalog_events.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id").agg(pick.alias("_p"))
            .select("movie_id", "_p.title", "_p.parsed_price", "_p.event_time"))


def movie_funnel(item_views: DataFrame, cart_adds: DataFrame, priced: DataFrame,
                 latest: DataFrame) -> DataFrame:
    """Per catalog movie: item views, cart adds, priced checkouts, revenue and conversion rates.

    Views and cart adds resolve their item id text to a movie as checkouts
    do (digits only, leading zeros allowed).  Rows are counted per item id
    text first, so a hot movie's millions of views reach the join as a few
    rows; unresolvable ids are left out (see ``orphan_item_refs``).
    """
    views = (item_views.where(F.col("item_id").isNotNull())
             .select("item_id", F.lit(1).alias("v"), F.lit(0).alias("c")))
    adds = (cart_adds.where(F.col("item_id").isNotNull())
            .select("item_id", F.lit(0).alias("v"), F.lit(1).alias("c")))
    per_item = views.unionByName(adds).groupBy("item_id").agg(F.sum("v").alias("v"), F.sum("c").alias("c"))
    keys = latest.select(F.col("movie_id").cast("string").alias("_movie_key"), "movie_id", "title")
    interest = (per_item.withColumn("_movie_key", movie_key(F.col("item_id")))
                .join(keys, "_movie_key")
                .groupBy("movie_id").agg(F.sum("v").cast("bigint").alias("views"),
                                         F.sum("c").cast("bigint").alias("cart_adds")))
    sales = priced.groupBy("movie_id").agg(F.count(F.lit(1)).alias("checkouts"),
                                           F.sum(F.col("purchase_amount").cast("double")).alias("revenue"))
    out = (keys.select("movie_id", "title").join(interest, "movie_id", "left").join(sales, "movie_id", "left")
           .select("movie_id", "title",
                   *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("views", "cart_adds", "checkouts")),
                   F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))
    return out.withColumns({
        "view_to_cart": F.when(F.col("views") > 0, F.col("cart_adds") / F.col("views")),
        "cart_to_checkout": F.when(F.col("cart_adds") > 0, F.col("checkouts") / F.col("cart_adds")),
    })


def payment_mix_daily(checkouts: DataFrame, cart_table: DataFrame, latest: DataFrame) -> DataFrame:
    """Checkouts per UTC day and payment method as sent, with how many were priced and their revenue.

    Payment methods are reported exactly as sent, so variants such as
    ``card`` or an empty method show up as their own rows; checkouts without
    an event time are left out.
    """
    r = resolve_checkouts(checkouts.select("partition", "offset", "user_id", "cart_id", "event_ts",
                                           "payment_method"), cart_table, latest)
    priced = F.col("reason").isNull()
    return (r.where(F.col("event_ts").isNotNull())
            .groupBy(F.to_date("event_ts").alias("day"), "payment_method")
            .agg(F.count(F.lit(1)).alias("checkouts"),
                 F.count(F.when(priced, 1)).alias("priced_checkouts"),
                 F.coalesce(F.sum(F.when(priced, F.col("purchase_amount").cast("double"))), F.lit(0.0))
                 .alias("revenue")))


def cart_abandonment(cart_table: DataFrame, checkouts: DataFrame, latest: DataFrame,
                     limit_hours: float = 24) -> DataFrame:
    """Carts per movie and UTC day they were filled, and how many were not checked out in time.

    ``cart_table`` has cart_id, item_id and timestamp text.  Carts without a
    readable time or a catalog movie are left out.  Only the first checkout of
    a cart matters, so checkouts are reduced to one time per cart before the
    join, and repeated records change nothing.
    """
    added_at = parse_utc_time(F.col("timestamp"), ISO_EVENT_TIME)
    filled = (cart_table.select("cart_id", movie_key(F.col("item_id")).alias("_movie_key"), added_at.alias("added_at"))
              .where(F.col("added_at").isNotNull() & F.col("_movie_key").isNotNull())
              .join(catalog_keys(latest).select("_movie_key", "movie_id"), "_movie_key"))
    first_checkout = (checkouts.where(F.col("cart_id").isNotNull() & F.col("event_ts").isNotNull())
                      .groupBy("cart_id").agg(F.min("event_ts").alias("checked_out_at")))
    until = F.timestamp_micros(F.unix_micros("added_at") + round(limit_hours * 3_600_000_000))
    abandoned = F.coalesce(F.col("checked_out_at") > until, F.lit(True))
    return (filled.join(first_checkout, "cart_id", "left")
            .groupBy("movie_id", F.to_date("added_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("carts"), F.count(F.when(abandoned, 1)).alias("abandoned"))
            .withColumn("abandoned_share", F.col("abandoned") / F.col("carts")))


def catalog_topic_drift(latest: DataFrame, topic_latest: DataFrame) -> DataFrame:
    """Movies whose latest catalog event on the topic differs from the current catalog files.

    ``drift`` is missing_on_topic, missing_in_files, title, price or
    title_and_price.  Both sides hold one row per movie, so the full outer
    join moves one row per movie and side.
    """
    files = latest.select("movie_id", F.col("title").alias("file_title"),
                          F.col("parsed_price").alias("file_price"), F.lit(True).alias("_f"))
    topic = topic_latest.select("movie_id", F.col("title").alias("topic_title"),
                                F.col("parsed_price").alias("topic_price"), F.lit(True).alias("_t"))
    j = files.join(topic, "movie_id", "full")
    title_diff = ~F.col("file_title").eqNullSafe(F.col("topic_title"))
    price_diff = ~F.col("file_price").eqNullSafe(F.col("topic_price"))
    drift = (F.when(F.col("_t").isNull(), "missing_on_topic")
             .when(F.col("_f").isNull(), "missing_in_files")
             .when(title_diff & price_diff, "title_and_price")
             .when(title_diff, "title")
             .when(price_diff, "price"))
    return (j.select("movie_id", "file_title", "file_price", "topic_title", "topic_price", drift.alias("drift"))
            .where(F.col("drift").isNotNull()))
