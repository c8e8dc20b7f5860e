"""Sales as checkouts and carts stream in, whichever of the two comes first.

A stream-to-stream join remembers every checkout and every cart, so a checkout
that comes before its cart becomes a sale when the cart arrives.  Stored carts
enter the same join as its first rows.  Each micro-batch writes what it
changes, per movie and hour: a checkout that starts to wait, one that finds its
cart, and a correction where an earlier record of a cart comes later.  Totals
are sums of these changes; no batch reads more than the matches of the offsets
it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.sales import catalog_keys, movie_key
from marquee.streaming.sinks import batch_partition, read_batches, unseen_rows

RECORD = ["partition", "offset"]


def checkouts_with_carts(checkouts: DataFrame, cart_adds: DataFrame, stored_carts: DataFrame) -> DataFrame:
    """Every checkout as it arrives (``cart`` null), and again with each record of its cart.

    All three are streams; landed ones carry broker_timestamp, and stored carts
    have no position, which makes them come first.
    """
    position = lambda *values: F.struct(*(v.alias(n) for n, v in zip(("at", "partition", "offset"), values))).alias("position")
    nowhere = [F.lit(None).cast(t) for t in ("timestamp", "int", "bigint")]
    carts = (stored_carts.select("cart_id", "item_id", position(*nowhere)).unionByName(
        cart_adds.where(F.col("item_id").isNotNull()).select(
            "cart_id", "item_id", position(*map(F.col, ("broker_timestamp", *RECORD))))))
    arrived = checkouts.select(*RECORD, "cart_id", "broker_timestamp")
    matched = arrived.join(carts.where(F.col("cart_id").isNotNull()), "cart_id").select(
        *arrived.columns, F.struct("position", "item_id").alias("cart"))
    return arrived.withColumn("cart", F.lit(None).cast(matched.schema["cart"].dataType)).unionByName(matched)


def _better_matches(matched: DataFrame, known: DataFrame | None) -> DataFrame:
    """The first cart record of each checkout, with the match it replaces, where it comes before the known one."""
    first = F.min_by(F.struct("broker_timestamp", "cart"), "cart.position").alias("new")
    new = matched.groupBy(*RECORD).agg(first)
    if known is None:
        return new.withColumn("old", F.lit(None).cast("struct<hour:timestamp,movie_id:int,amount:double>"))
    low, high = matched.agg(F.min("offset"), F.max("offset")).first()
    old = (known.where(F.col("offset").between(low, high)).groupBy(*RECORD)
           .agg(F.max_by(F.struct("position", "match"), "batch_id").alias("before")))
    return (new.join(old, RECORD, "left")
            .where(F.col("before").isNull() | (F.col("new.cart.position") < F.col("before.position")))
            .select(*RECORD, "new", F.col("before.match").alias("old")))


def sales_writer(spark: SparkSession, run_dir: str, latest: DataFrame) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for rows of ``checkouts_with_carts``, priced by the catalog ``latest``.

    Writes ``arrived`` (checkouts), ``matches`` (the cart each one has) and
    ``changes`` below ``run_dir``, each per batch id, so a batch that is
    replayed after a stop replaces its own rows.
    """
    hour = lambda at: F.date_trunc("hour", at)

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived_path, matches_path = f"{run_dir}/arrived", f"{run_dir}/matches"
        batch = batch.persist()
        try:
            arrived = unseen_rows(batch.where("cart is null").drop("cart").dropDuplicates(RECORD), arrived_path, batch_id, RECORD)
            arrived.write.mode("overwrite").parquet(batch_partition(arrived_path, batch_id))
            known = read_batches(spark, matches_path)
            better = _better_matches(batch.where("cart is not null"),
                                     known if known is None else known.where(F.col("batch_id") < batch_id))
            priced = (better.withColumn("_movie_key", movie_key(F.col("new.cart.item_id")))
                      .join(catalog_keys(latest), "_movie_key", "left"))
            since = F.greatest("new.broker_timestamp", "new.cart.position.at")     # a stored cart has no time
            (priced.select(*RECORD, F.col("new.cart.position").alias("position"), "old", F.struct(
                hour(since).alias("hour"), "movie_id", F.col("purchase_amount").cast("double").alias("amount")).alias("match"))
             .write.mode("overwrite").parquet(batch_partition(matches_path, batch_id)))
        finally:
            batch.unpersist()

        def signed(match: str, sign: int) -> DataFrame:
            sold = F.col("movie_id").isNotNull().cast("int") * sign
            return matches.where(F.col(match).isNotNull()).select(f"{match}.*").select(
                "hour", "movie_id", sold.alias("sales"), (F.coalesce("amount", F.lit(0.0)) * sign).alias("amount"),
                F.lit(-sign).alias("waiting"))
        matches = spark.read.parquet(batch_partition(matches_path, batch_id))
        waits = spark.read.parquet(batch_partition(arrived_path, batch_id)).select(
            hour(F.col("broker_timestamp")).alias("hour"), F.lit(None).cast("int").alias("movie_id"), F.lit(0).alias("sales"),
            F.lit(0.0).alias("amount"), F.col("cart_id").isNotNull().cast("int").alias("waiting"), F.lit(1).alias("checkouts"))
        changes = waits.unionByName(signed("match", 1).unionByName(signed("old", -1)).withColumn("checkouts", F.lit(0)))
        (changes.groupBy("hour", "movie_id")
         .agg(*(F.sum(c).alias(c) for c in ("sales", "amount", "waiting", "checkouts")))
         .withColumn("processing_time", F.current_timestamp())
         .write.mode("overwrite").parquet(batch_partition(f"{run_dir}/changes", batch_id)))
    return write


def sales_by_movie(changes: DataFrame) -> DataFrame:
    """movie_id, total_sales, checkouts and the time of the last change of every movie sold so far."""
    return (changes.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.sum("amount").alias("total_sales"), F.sum("sales").alias("checkouts"),
                 F.max("processing_time").alias("processing_time")).where("checkouts > 0"))


def sales_by_hour(changes: DataFrame) -> DataFrame:
    """hour_start, sales, total_sales and waiting checkouts as they stood at the end of every hour.

    Hours run from that of the first checkout to that of the last checkout or
    sale.  The running sums go over one row an hour.
    """
    hours = changes.groupBy("hour").agg(*(F.sum(c).alias(c) for c in ("sales", "amount", "waiting", "checkouts")),
                                        F.max(F.col("sales") != 0).alias("sold"))
    span = hours.agg(F.min(F.when(F.col("checkouts") > 0, F.col("hour"))).alias("first"),
                     F.max(F.when((F.col("checkouts") > 0) | F.col("sold"), F.col("hour"))).alias("last"))
    every = span.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return every.join(hours, "hour", "left").select(
        F.col("hour").alias("hour_start"), total("sales").cast("bigint").alias("sales"),
        total("amount").cast("double").alias("total_sales"), total("waiting").cast("bigint").alias("waiting"))
