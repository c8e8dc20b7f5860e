"""Sessions kept in state: late events, any order and any cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from compare import assert_same_rows
from marquee.operators import landing as L
from marquee.plans import sessions, streams
from marquee.sources.tables import topic_messages
from marquee.sources.topics import topic_stream
from marquee.streaming import sessions as session_state
from marquee.streaming.sessions import HOUR_MICROS, SessionChanges, SessionProcessor, paired


class MemoryState:
    """A state variable in memory, with the calls that the processor makes."""

    def __init__(self):
        self.values = {}

    def exists(self):
        return None in self.values

    def get(self):
        return self.values[None]

    def update(self, value):
        self.values[None] = value

    def getValue(self, key):
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = value


def test_changes_add_up_to_the_sessions_of_all_events():
    """Made-up events in random batches: after each one the changes give what pairing everything gives."""
    for seed in range(300):
        choose = random.Random(seed)
        user = SessionChanges()
        user.hours, user.index = MemoryState(), MemoryState()
        current, known = Counter(), set()
        for _ in range(6):
            batch = [(choose.randrange(0, 8 * HOUR_MICROS, HOUR_MICROS // 4), choose.randrange(2)) for _ in range(choose.randrange(5))]
            new = {}
            for at, kind in batch:
                new.setdefault(at // HOUR_MICROS, set()).add(2 * at + kind)
            current.update(user.changes(new))
            known |= {2 * at + kind for at, kind in batch}
            assert +current == Counter(paired(sorted(known))) and min(current.values(), default=0) >= 0


class CountedMap(MemoryState):
    """A map state that counts its calls; a missing key has no value."""

    calls = 0

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def test_users_share_calls_and_outgrow_their_one_entry(monkeypatch):
    """Made-up events of 40 users in parts: two state calls a user and batch while events are few, and the same sessions after."""
    for few in (1000, 8):
        monkeypatch.setattr(session_state, "FEW_EVENTS", few)
        choose, processor = random.Random(few), SessionProcessor()
        processor.users, processor.days = CountedMap(), CountedMap()
        current, known = Counter(), {user: set() for user in range(40)}
        for batch in range(1, 5):
            events = [(choose.randrange(40), choose.randrange(0, 40 * 24 * HOUR_MICROS, HOUR_MICROS)) for _ in range(200)]
            parts = [pd.DataFrame(events[i:i + 50], columns=["user_id", "event"]) for i in range(0, 200, 50)]
            for changes in processor.handleInputRows((0,), iter(parts), None):
                for user, start, end, n in changes.astype(object).itertuples(index=False):
                    current[user, start, None if pd.isna(end) else end] += n
            for user, event in events:
                known[user].add(event)
            assert +current == Counter((user, *session) for user, own in known.items() for session in paired(sorted(own)))
            assert few == 8 or (processor.users.calls <= 80 * batch and processor.days.calls == 0)
        assert few == 1000 or processor.days.calls > 0


def test_many_users_take_few_state_calls():
    """Made-up events of 5,000 users: the state is read and written by the part, not by the user."""
    choose, processor = random.Random(5), SessionProcessor()
    processor.users, processor.days = CountedMap(), CountedMap()
    events = [(choose.randrange(5000), choose.randrange(0, 40 * 24 * HOUR_MICROS, HOUR_MICROS)) for _ in range(20_000)]
    (changes,) = processor.handleInputRows((0,), iter([pd.DataFrame(events, columns=["user_id", "event"])]), None)
    assert processor.users.calls <= 2 * session_state.USER_PARTS and processor.days.calls == 0
    known = {}
    for user, event in events:
        known.setdefault(user, set()).add(event)
    assert len(changes) == sum(len(paired(sorted(own))) for own in known.values())


def test_days_in_any_order_with_a_restart_equal_the_batch_jobs(spark, data_dir, scratch):
    """Odd tables, a broker day per batch, the days shuffled and the stream restarted half-way."""
    root = f"{data_dir}/odd"
    events = topic_messages(spark, root).where(F.col("topic").isin(L.SIGN_IN_TOPIC, L.SIGN_OUT_TOPIC))
    events.withColumn("day", F.dayofmonth("timestamp")).repartition("day").write.partitionBy("day").parquet(f"{scratch}/days")
    days = sorted(d for d in os.listdir(f"{scratch}/days") if d.startswith("day="))
    random.Random(1).shuffle(days)
    os.makedirs(f"{scratch}/topic")
    source = lambda topics: topic_stream(spark, topics, path=f"{scratch}/topic", max_files_per_trigger=4)
    for half in (days[:14], days[14:]):
        for day in half:
            (part,) = [f for f in os.listdir(f"{scratch}/days/{day}") if f.startswith("part-")]
            os.rename(f"{scratch}/days/{day}/{part}", f"{scratch}/topic/{day}.parquet")
            os.utime(f"{scratch}/topic/{day}.parquet", (1_700_000_000 + days.index(day),) * 2)
        got = streams.session_metrics_stream(spark, root, source, f"{scratch}/run")
    assert_same_rows(got.collect(), sessions.pair_sessions(spark, root).collect())
    live = streams.live_session_metrics(spark, root, source, f"{scratch}/run")
    assert_same_rows(live.select("at", "active_sessions").collect(), sessions.active_sessions(spark, root).collect())
