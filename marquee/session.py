"""Session settings and shared-folder helpers.

Every job in this package works in UTC: event times on the wire are zoneless
UTC text, and day windows start at UTC midnight.  Jobs that keep state
(streaming checkpoints, staged tables, quarantine tables) write below the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage so a lost executor or a restarted driver finds it again.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package relies on.  Adaptive execution re-plans joins
# and aggregations from runtime sizes (broadcast only when the measured side is
# small, split skewed partitions of a hot user or movie).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (windows, de-duplication, sessions) in RocksDB, which
    # spills to local disk instead of holding every key on the JVM heap, with
    # changelog checkpoints that upload only what changed per batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove checkpointed intermediate results once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this package expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all time text here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None):
    """Settings a stream fixes at its first start: shuffle and state partitions, and the state store.

    Partitions default to the cluster's parallelism (pass a number sized to
    the production rate instead): a micro-batch is small, and its shuffles
    are not coalesced.  Its plans are not adapted either, as a job for every
    shuffle and a new plan after it take longer than its data.  The state
    store is RocksDB.  The session's own values are restored afterwards.
    """
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
              "spark.sql.adaptive.enabled": "false",
              STATE_PROVIDER: SESSION_DEFAULTS[STATE_PROVIDER]}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: state written to a machine-local
    folder would be lost with the executor or driver that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    For an input that a plan reads in several branches (an ordered scan reads
    its rows and a per-bucket summary of them): without it each branch would
    scan and decode the topic again.  The checkpoint survives executor loss,
    unlike a cache or a local checkpoint.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/marquee/checkpoints")
    return df.checkpoint(eager=True)
