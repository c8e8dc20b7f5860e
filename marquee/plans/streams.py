"""Streaming jobs run over a table folder: each reads ``topic_messages`` as a topic stream.

Each job starts its query with an ``availableNow`` trigger (process what is
there, then stop; the same code runs continuously with a processing-time
trigger), waits for it, and returns the table its sink wrote.  Checkpoints and
tables live in a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import landing as L
from marquee.operators import sessions as N
from marquee.session import materialize, new_run_dir, stream_settings, table_path, use_utc
from marquee.sources.registry import load_subjects
from marquee.sources.sinks import is_folder
from marquee.sources.tables import read_table, schema_registry, topic_messages
from marquee.sources.topics import topic_stream
from marquee.streaming import erasure, ingest, metrics
from marquee.streaming import sales as live_sales_tables
from marquee.streaming import sessions as session_state
from marquee.streaming.sinks import idempotent_writer, latest_per_key, read_batches

TOPIC_FILE = "topic_messages.parquet"
AVAILABLE_NOW = {"availableNow": True}

# Stored tables with personal data, beside the loaded event tables.
PERSONAL_TABLES = ["signups", "stored_users", "stored_carts"]


def table_source(spark: SparkSession, root: str):
    """A function returning the stream of some topics from the folder's topic records.

    The records may be one Parquet file or a folder of part files.
    """
    table = table_path(root, "topic_messages")
    if is_folder(spark, table):
        return lambda topics: topic_stream(spark, topics, path=table)
    return lambda topics: topic_stream(spark, topics, path=root, glob=TOPIC_FILE)


def _run(rows: DataFrame, table: str, checkpoint: str, mode: str, name: str,
         trigger: dict | None = None, state_partitions: int | None = None) -> None:
    spark = rows.sparkSession
    with stream_settings(spark, state_partitions):
        q = (rows.writeStream.outputMode(mode)
             .foreachBatch(idempotent_writer(table, with_processing_time=True))
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(**(trigger or AVAILABLE_NOW)).start())
        q.awaitTermination()


def _empty_like(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    return spark.range(0).select(*(F.lit(None).cast(t).alias(c) for c, t in columns.items()))


METRIC_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp", "window_type": "string",
                  "registration_count": "bigint", "processing_time": "timestamp"}


def registration_window_metrics(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Registration counts per closed tumbling and sliding hour, appended once per window."""
    use_utc(spark)
    run = new_run_dir(spark, "streams/registration_metrics")
    subjects = load_subjects(schema_registry(spark, root), [L.REGISTRATION_TOPIC])
    rows = ingest.land_stream(table_source(spark, root)([L.REGISTRATION_TOPIC]), subjects,
                              L.REGISTRATION_TOPIC, event_watermark=metrics.WATERMARK)
    counts = (metrics.distinct_registration_window_counts(rows) if distinct
              else metrics.registration_window_counts(rows))
    table = f"{run}/user_metrics.user_registration_metrics"
    _run(counts, table, f"{run}/checkpoint", "append", "registration_metrics")
    out = read_batches(spark, table)
    if out is None:
        return _empty_like(spark, METRIC_COLUMNS)
    return out.select(*METRIC_COLUMNS)


def distinct_registration_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registering users per closed tumbling and sliding hour."""
    return registration_window_metrics(spark, root, distinct=True)


def movie_daily_list_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest update-mode list-price total per movie and UTC day."""
    use_utc(spark)
    run = new_run_dir(spark, "streams/movie_sales_metrics")
    subjects = load_subjects(schema_registry(spark, root), [L.CATALOG_TOPIC])
    rows = ingest.land_stream(table_source(spark, root)([L.CATALOG_TOPIC]), subjects,
                              L.CATALOG_TOPIC, event_watermark=metrics.WATERMARK)
    table = f"{run}/movie_sales_metrics"
    _run(metrics.daily_list_totals(rows), table, f"{run}/checkpoint", "update", "movie_sales_metrics")
    cols = {"movie_id": "string", "window_start": "timestamp", "window_end": "timestamp",
            "total_sales": "double", "processing_time": "timestamp"}
    out = read_batches(spark, table)
    if out is None:
        return _empty_like(spark, cols)
    return latest_per_key(out, ["movie_id", "window_start"]).select(*cols)


def stored_cart_source(spark: SparkSession, root: str) -> DataFrame:
    """The carts stored before the streams began, as a stream that ends with them."""
    table = table_path(root, "stored_carts")
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    return reader.parquet(table) if is_folder(spark, table) else reader.option(
        "pathGlobFilter", "stored_carts.parquet").parquet(root)


def run_sales_stream(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame | None:
    """Match the checkout and cart streams until both are read; the table of changes so far.

    A run in the ``run_dir`` of an earlier one goes on from its checkpoint.
    The current catalog is read once when the query starts.
    """
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "streams/sales")
    source = source or table_source(spark, root)
    subjects = load_subjects(schema_registry(spark, root), [L.CHECKOUT_TOPIC, L.CART_TOPIC])
    checkouts, adds = (ingest.land_stream(source([topic]), subjects, topic, extra=("timestamp",))
                       for topic in (L.CHECKOUT_TOPIC, L.CART_TOPIC))
    rows = live_sales_tables.checkouts_with_carts(checkouts, adds, stored_cart_source(spark, root))
    latest = materialize(C.latest_catalog(read_table(spark, root, "catalog_lines")))
    with stream_settings(spark):
        (rows.writeStream.foreachBatch(live_sales_tables.sales_writer(spark, run, latest))
         .option("checkpointLocation", f"{run}/checkpoint").queryName("sales")
         .trigger(**AVAILABLE_NOW).start().awaitTermination())
    return read_batches(spark, f"{run}/changes")


def checkout_sales_stream(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame:
    """Running sales per movie; a checkout counts as soon as its cart is known, in whichever order they come."""
    changes = run_sales_stream(spark, root, source, run_dir)
    if changes is None:
        return _empty_like(spark, {"movie_id": "int", "total_sales": "double", "checkouts": "bigint",
                                   "processing_time": "timestamp"})
    return live_sales_tables.sales_by_movie(changes)


def live_sales(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame:
    """Sales, their total and the checkouts that wait for a cart, as they stood at the end of every hour."""
    changes = run_sales_stream(spark, root, source, run_dir)
    if changes is None:
        return _empty_like(spark, {"hour_start": "timestamp", "sales": "bigint", "total_sales": "double", "waiting": "bigint"})
    return live_sales_tables.sales_by_hour(changes)


def topics_to_tables(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Decode all seven topics into their warehouse tables; rows loaded per route."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "streams/ingest")
    subjects = load_subjects(schema_registry(spark, root), L.ALL_TOPICS)
    queries = ingest.start_routes(spark, table_source(spark, root), subjects, run, AVAILABLE_NOW)
    ingest.await_all(queries)
    return ingest.route_report(spark, run)


def erase_users(spark: SparkSession, root: str, user_ids: Iterable[int] = (100,), run_dir: str | None = None) -> DataFrame:
    """Erase users from the six loaded event tables and the sign-up, user and cart tables; rows removed and kept.

    The topics are loaded first, or what is new in them when ``run_dir`` is
    that of an earlier run.  The tables of ``root`` stay as they are; their
    copies without the users go to a fresh folder below the shared folder.
    """
    run = run_dir or new_run_dir(spark, "streams/ingest")
    topics_to_tables(spark, root, run)
    users = spark.createDataFrame([(u,) for u in sorted(set(user_ids))], "user_id bigint")
    erasure.list_erased(users, run)
    reports = []
    for route in ingest.ROUTES:
        if route.topic in L.USER_TOPICS:
            table, _ = ingest.route_paths(run, route)
            before = read_batches(spark, table)
            erasure.erase_from_batches(spark, table, users)
            reports.append(erasure.erasure_report(route.table_name, before, read_batches(spark, table), users))
    copies = new_run_dir(spark, "tables/without_erased_users")
    for name in PERSONAL_TABLES:
        before = read_table(spark, root, name)
        after = erasure.erase_from_table(before, users, f"{copies}/{name}.parquet")
        reports.append(erasure.erasure_report(name, before, after, users))
    return reduce(DataFrame.unionByName, reports)


def ingest_batch_log(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame:
    """What the topic load brought in per topic and hour of broker time, so that a silent topic shows at once.

    A run in the ``run_dir`` of an earlier one goes on from its checkpoints.
    """
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "streams/logged_ingest")
    subjects = load_subjects(schema_registry(spark, root), L.ALL_TOPICS)
    ingest.await_all(ingest.start_routes(spark, source or table_source(spark, root), subjects, run, AVAILABLE_NOW,
                                         batch_writer=ingest.logged_writer, extra=("timestamp",)))
    return ingest.load_log(spark, run)


def session_events_stream(spark: SparkSession, root: str, source=None) -> DataFrame:
    """Sign-in and sign-out events of the two topics as one stream of (user_id, event_ts, kind)."""
    topics = [L.SIGN_IN_TOPIC, L.SIGN_OUT_TOPIC]
    subjects = load_subjects(schema_registry(spark, root), topics)
    stream = (source or table_source(spark, root))(topics)
    decoded = L.decode_records(stream.select("topic", "partition", "offset", "value"), subjects,
                               ["topic", "partition", "offset"])
    # Copies of an event need no removal: a repeated sign-in or sign-out
    # changes no session.
    kind = F.when(F.col("topic") == L.SIGN_IN_TOPIC, F.lit(N.SIGN_IN)).otherwise(F.lit(N.SIGN_OUT))
    return (decoded.select("user_id", L.event_time(L.SIGN_IN_TOPIC).alias("event_ts"), kind.alias("kind"))
            .where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()))


def run_session_stream(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> str:
    """Keep sessions and their metrics current from both topics; the folder with the written tables.

    A run in the ``run_dir`` of an earlier one goes on from its checkpoint.
    """
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "streams/sessions")
    with stream_settings(spark):
        (session_state.session_changes(session_events_stream(spark, root, source)).writeStream.outputMode("update")
         .foreachBatch(session_state.session_writer(spark, run))
         .option("checkpointLocation", f"{run}/checkpoint").queryName("sessions")
         .trigger(**AVAILABLE_NOW).start().awaitTermination())
    return run


def session_metrics_stream(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame:
    """Every user's sessions as the sign-in and sign-out streams leave them."""
    out = read_batches(spark, f"{run_session_stream(spark, root, source, run_dir)}/sessions")
    if out is None:
        return _empty_like(spark, {"user_id": "bigint", "session_start": "timestamp", "session_end": "timestamp"})
    return session_state.current_sessions(out)


def live_session_metrics(spark: SparkSession, root: str, source=None, run_dir: str | None = None) -> DataFrame:
    """Active sessions and their mean age at every reporting instant, as the streams leave them."""
    out = read_batches(spark, f"{run_session_stream(spark, root, source, run_dir)}/metrics")
    if out is None:
        return _empty_like(spark, {"at": "timestamp", "active_sessions": "bigint", "avg_active_seconds": "double"})
    return session_state.current_metrics(out)
