"""Erased users leave every table and don't come back with a restarted load."""

from __future__ import annotations

import datetime as dt

import bruteforce as B
from compare import assert_same_rows, spark_rows
from marquee.operators.landing import ROUTE_TABLES, USER_TOPICS
from marquee.plans import streams
from marquee.streaming import erasure
from marquee.streaming.sinks import idempotent_writer, read_batches


def test_users_are_erased_from_every_table(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    gone = {100, B.table(root, "stored_users")[0]["user_id"], -5}
    tables = {ROUTE_TABLES[t]: B.land(root, t) for t in USER_TOPICS}
    tables |= {name: B.table(root, name) for name in streams.PERSONAL_TABLES}
    expected = [(name, n := sum(r["user_id"] in gone for r in rows), len(rows) - n) for name, rows in tables.items()]
    assert_same_rows(spark_rows(streams.erase_users(spark, root, gone, scratch)), expected)
    streams.topics_to_tables(spark, root, scratch)
    again = spark_rows(streams.erase_users(spark, root, gone, scratch))
    loaded = set(ROUTE_TABLES.values())
    assert_same_rows([r for r in again if r[0] in loaded], [(name, 0, kept) for name, _, kept in expected if name in loaded])


def test_later_batches_bring_back_only_new_events(spark, scratch):
    noon = dt.datetime(2025, 3, 3, 12)
    hour = dt.timedelta(hours=1)
    table = f"{scratch}/tables/events"
    load = idempotent_writer(table, dedupe_keys=["offset"])

    def write(rows, batch_id):
        batch = spark.createDataFrame(rows, "offset long, user_id long, event_ts timestamp")
        load(erasure.without_erased(batch, scratch), batch_id)

    first = [(1, 7, noon), (2, 8, noon), (3, None, noon), (4, 7, None)]
    write(first, 0)
    users = spark.createDataFrame([(7,)], "user_id long")
    erasure.list_erased(users, scratch, noon + hour)
    erasure.erase_from_batches(spark, table, users)
    kept = [(2, 8, noon), (3, None, noon)]
    read = lambda: read_batches(spark, table).select("offset", "user_id", "event_ts").collect()
    assert_same_rows(read(), kept)
    write(first, 0)                                                     # the batch again, as after a crash
    write([first[0], (5, 7, noon), (6, 7, None), (7, 7, noon + 2 * hour), (8, 9, noon)], 1)
    assert_same_rows(read(), [*kept, (7, 7, noon + 2 * hour), (8, 9, noon)])
    for user, left in ((9, [*kept, (7, 7, noon + 2 * hour)]), (7, kept), (8, kept[1:])):     # one after the other
        erasure.erase_from_batches(spark, table, spark.createDataFrame([(user,)], "user_id long"))
        assert_same_rows(read(), left)
