"""The minute-rule stream, stopped inside a batch write and restarted, equals the batch replay."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from marquee.streaming import replay

TOPIC = "user_registration_topic"


def stage_days(sf: str, folder: str) -> None:
    table = pq.read_table(f"{sf}/topic_messages.parquet")
    table = table.filter(pc.equal(table["topic"], TOPIC))
    days = pc.strftime(table["timestamp"], format="%Y-%m-%d", locale="C")
    for day in sorted(set(days.to_pylist())):
        path = f"{folder}/d-{day}.parquet"
        pq.write_table(table.filter(pc.equal(days, day)), path)
        stamp = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


class Stop(Exception):
    pass


def test_a_small_batch_after_many_open_windows_is_written_by_several_tasks(spark, scratch, monkeypatch):
    """The open windows are written again with every batch, however few rows it has."""
    monkeypatch.setattr(replay, "STATE_BYTES_PER_TASK", 500)
    step = replay.minute_rule_writer(f"{scratch}/state", f"{scratch}/output", [("day", "1 day", None)], False, key="movie")
    at = dt.datetime(2024, 1, 1, 12)
    columns = "partition int, offset long, event_ts timestamp, broker_timestamp timestamp, movie string"
    step(spark.createDataFrame([(0, i, at, at, f"m{i}") for i in range(2000)], columns), 0)
    step(spark.createDataFrame([(0, 2000, at, at, "m0")], columns), 1)
    parts = [f for f in os.listdir(f"{scratch}/state/open/batch_id=1") if f.startswith("part-")]
    assert len(parts) > 1
    totals = spark.read.parquet(f"{scratch}/state/open/batch_id=1")
    assert {r["key"]: r["n"] for r in totals.collect()} == {f"m{i}": 2 if i == 0 else 1 for i in range(2000)}
