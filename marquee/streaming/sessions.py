"""Sign-in sessions and their metrics, kept current as events stream in.

The state store keeps each user's events, by the day where they are many.
There an event changes only the sessions around it: from the last day before it that ended signed out to
the next day with a sign-out.  Those days are paired again, and what differs
is passed on as sessions that go and sessions that come.  So an event that
arrives late, however late, corrects its sessions; the result depends neither
on the order of events nor on batch sizes, and no batch reads older data than
the days it changes.

Each micro-batch writes its changes, to the sessions and to the reporting
instants, under its batch id: a batch that is replayed after a stop replaces
its own rows.  Current sessions and metrics are sums of changes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from marquee.operators.sessions import REPORT_EVERY_SECONDS, SIGN_IN, SIGN_OUT, ceil_to
from marquee.streaming.sinks import batch_partition

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
# Users share a call of the processor with others of their group, and an entry of the state with others of their part
# of it; most have few events, and calls of their own cost more.
USER_GROUPS = 1024
USER_PARTS = 16
EVENTS_AT_ONCE = 1_000_000
FEW_EVENTS = 1000
# The end of an open session, and the entry that lists a user's days.
OPEN = INDEX = -2**63
CHANGES = "user_id long, session_start long, session_end long, sessions int"


def paired(events: list[int]) -> list[tuple[int, int | None]]:
    """(start, end) of the sessions in sorted events, each twice its time plus its kind; no session is open before them."""
    found, start = [], None
    for event in events:
        at, kind = divmod(event, 2)
        if kind == SIGN_IN and start is None:
            start = at
        elif kind == SIGN_OUT and start is not None:
            found.append((start, at))
            start = None
    return found + ([(start, None)] if start is not None else [])


class SessionChanges:
    """Turns a user's new events into the sessions they end (-1) and begin (1).

    ``hours`` has the user's events by hour, or by another stretch of time, and ``index`` those with any.
    """

    def changes(self, new: dict[int, set[int]]) -> Counter:
        known = list(self.index.get()[0]) if self.index.exists() else []
        read: dict[int, list[int]] = {}

        def events(hour: int) -> list[int]:
            if hour not in read:
                read[hour] = list(self.hours.getValue((hour,))[0])
            return read[hour]

        changed, written = Counter(), set()
        for hour, added in sorted(new.items()):
            place = bisect_left(known, hour)
            before = events(hour) if known[place:place + 1] == [hour] else []
            after = sorted(added.union(before))
            if after == before:
                continue
            first, last = place, place + bool(before)
            while first > 0 and events(known[first - 1])[-1] % 2 == SIGN_IN:
                first -= 1
            while last < len(known) and (last == place + bool(before) or all(e % 2 == SIGN_IN for e in events(known[last - 1]))):
                last += 1
            earlier, later = ([e for h in known[a:b] for e in events(h)] for a, b in ((first, place), (place + bool(before), last)))
            changed.update(paired(earlier + after + later))
            changed.subtract(paired(earlier + before + later))
            if not before:
                insort(known, hour)
            read[hour] = after
            written.add(hour)
        for hour in written:
            self.hours.updateValue((hour,), (read[hour],))
        if written:
            self.index.update((known,))
        return Counter({session: n for session, n in changed.items() if n})


def paired_of_all(events: np.ndarray) -> np.ndarray:
    """``paired`` for the rows (user_id, event), in order, of many users: rows (user_id, start, end), ``OPEN`` without an end."""
    user, kind = events[:, 0], events[:, 1] % 2
    signed_in = np.zeros(len(events), bool)      # whether the user's event before was a sign-in
    signed_in[1:] = (user[1:] == user[:-1]) & (kind[:-1] == SIGN_IN)
    marks = events[(kind == SIGN_IN) != signed_in]      # starts and ends take turns
    starts = np.flatnonzero(marks[:, 1] % 2 == SIGN_IN)
    after = np.minimum(starts + 1, len(marks) - 1)
    ended = (marks[after, 0] == marks[starts, 0]) & (after > starts)
    return np.column_stack([marks[starts, 0], marks[starts, 1] // 2, np.where(ended, marks[after, 1] // 2, OPEN)])


def distinct(events: np.ndarray) -> np.ndarray:
    """The different rows (user_id, event), in order."""
    events = events[np.lexsort((events[:, 1], events[:, 0]))]
    return events[np.insert((events[1:] != events[:-1]).any(axis=1), 0, True)] if len(events) else events


def changed_sessions(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Rows (user_id, start, end, 1 or -1) that turn the sessions of the events ``before`` into those ``after``."""
    rows = np.concatenate([np.insert(paired_of_all(events), 3, n, axis=1) for events, n in ((before, -1), (after, 1))])
    rows = rows[np.lexsort(rows.T[2::-1])]
    same = (rows[1:, :3] == rows[:-1, :3]).all(axis=1)      # a session of both comes twice
    return rows[~(np.append(same, False) | np.insert(same, 0, False))] if len(rows) else rows


class UserDays:
    """The events of a user with many, an entry a day; has the calls of both states of ``SessionChanges``."""

    def __init__(self, days, user_id: int) -> None:
        self.days, self.user_id = days, user_id

    def exists(self) -> bool:
        return True

    def get(self) -> tuple:
        return self.days.getValue((self.user_id, INDEX)) or ((),)

    def update(self, value: tuple) -> None:
        self.days.updateValue((self.user_id, INDEX), value)

    def getValue(self, key: tuple) -> tuple:
        return self.days.getValue((self.user_id, *key))

    def updateValue(self, key: tuple, value: tuple) -> None:
        self.days.updateValue((self.user_id, *key), value)


def by_day(events: np.ndarray) -> dict[int, set[int]]:
    found = defaultdict(set)
    for event in events.tolist():
        found[event // (2 * DAY_MICROS)].add(event)
    return found


class SessionProcessor(StatefulProcessor):
    """Applies the new events of a group of users.

    Users with few events share an entry of the state with others of their
    part of the group, and are handled together.  A user with many has an
    entry a day, and is handled alone.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "user_id long, day long", "events array<long>")
        # Rows (user_id, event) of the users with few events, and the ids of those with many, as 64-bit numbers.
        self.users = handle.getMapState("users", "part long", "few binary, many binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Rows come in small parts and in any order: together, an entry is read and written once for many of them.
        parts, size = [], 0
        for part in rows:
            parts.append(part[["user_id", "event"]].to_numpy("int64"))
            size += len(part)
            if size >= EVENTS_AT_ONCE:
                yield from self.changed(np.concatenate(parts))
                parts, size = [], 0
        if parts:
            yield from self.changed(np.concatenate(parts))

    def changed(self, events: np.ndarray) -> Iterator[pd.DataFrame]:
        parts = np.unique(events[:, 0] % USER_PARTS).tolist()
        stored = [self.users.getValue((part,)) or (b"", b"") for part in parts]
        known, many = (np.frombuffer(b"".join(bytes(entry[i]) for entry in stored), "int64") for i in (0, 1))
        known = known.reshape(-1, 2)
        alone = np.isin(events[:, 0], many)
        found = self.changed_alone(events[alone])
        together = distinct(np.concatenate([known, events[~alone]]))
        touched = np.unique(events[~alone, 0])
        found.append(changed_sessions(known[np.isin(known[:, 0], touched)], together[np.isin(together[:, 0], touched)]))

        users, sizes = np.unique(together[:, 0], return_counts=True)
        grown = users[sizes > FEW_EVENTS]
        if len(grown):
            leaving = np.isin(together[:, 0], grown)
            self.changed_alone(together[leaving])      # their sessions are known, only their place is new
            together, many = together[~leaving], np.concatenate([many, grown])
        if len(grown) or len(together) > len(known):
            few_part, many_part = together[:, 0] % USER_PARTS, many % USER_PARTS
            order = np.argsort(few_part, kind="stable")
            together, bounds = together[order], np.searchsorted(few_part[order], [*parts, USER_PARTS])
            for place, part in enumerate(parts):
                entry = together[bounds[place]:bounds[place + 1]].tobytes(), many[many_part == part].tobytes()
                if entry != tuple(map(bytes, stored[place])):
                    self.users.updateValue((part,), entry)
        found = np.concatenate(found)
        if len(found):
            ends = pd.Series(found[:, 2], dtype="Int64").mask(found[:, 2] == OPEN)
            yield pd.DataFrame({"user_id": found[:, 0], "session_start": found[:, 1], "session_end": ends, "sessions": found[:, 3]})

    def changed_alone(self, events: np.ndarray) -> list[np.ndarray]:
        """The changes of users with many events, one after another."""
        events = events[np.argsort(events[:, 0], kind="stable")]
        users, starts = np.unique(events[:, 0], return_index=True)
        found = [np.empty((0, 4), "int64")]
        for user_id, own in zip(users.tolist(), np.split(events[:, 1], starts[1:])):
            user = SessionChanges()
            user.hours = user.index = UserDays(self.days, user_id)
            rows = [(user_id, start, OPEN if end is None else end, n) for (start, end), n in user.changes(by_day(own)).items()]
            found.append(np.array(rows, "int64").reshape(-1, 4))
        return found

    def close(self) -> None:
        """Nothing to release."""


def session_changes(events: DataFrame) -> DataFrame:
    """The changes to sessions from a stream of (user_id, event_ts, kind)."""
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users")
    event = (2 * F.unix_micros("event_ts") + F.col("kind")).alias("event")
    return events.select(group, "user_id", event).groupBy("users").transformWithStateInPandas(
        statefulProcessor=SessionProcessor(), outputStructType=CHANGES, outputMode="Update", timeMode="None").select(
        "user_id", *(F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")), "sessions")


def instant_changes(changes: DataFrame, every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """Per reporting instant: sessions that have begun and ended since the one before, and the start times they add."""
    begun = F.unix_micros("session_start").cast("decimal(38,0)") * F.col("sessions")
    starts = changes.select(ceil_to(F.col("session_start"), every_seconds).alias("at"), F.col("sessions").alias("started"),
                            F.lit(0).alias("ended"), begun.alias("begun"))
    ends = changes.where(F.col("session_end").isNotNull()).select(
        ceil_to(F.col("session_end"), every_seconds).alias("at"), F.lit(0).alias("started"), F.col("sessions").alias("ended"),
        (-begun).alias("begun"))
    return starts.unionByName(ends).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("started", "ended", "begun")))


def session_writer(spark: SparkSession, run_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the ``session_changes`` of a batch, and what they change per instant."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sessions = batch_partition(f"{run_dir}/sessions", batch_id)
        batch.write.mode("overwrite").parquet(sessions)
        instant_changes(spark.read.schema(batch.schema).parquet(sessions)).write.mode("overwrite").parquet(
            batch_partition(f"{run_dir}/metrics", batch_id))
    return write


def current_sessions(changes: DataFrame) -> DataFrame:
    """The sessions that all written changes leave."""
    session = ["user_id", "session_start", "session_end"]
    return changes.groupBy(*session).agg(F.sum("sessions").alias("n")).where("n > 0").select(*session)


def current_metrics(changes: DataFrame, every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """Active sessions and their mean age in seconds at every reporting instant, from all written changes.

    Instants run from the first session's start to the last start or end.  The
    running sums go over one row an instant.
    """
    known = changes.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("started", "ended", "begun")))
    span = known.agg(F.min(F.when(F.col("started") > 0, F.col("at"))).alias("first"),
                     F.max(F.when((F.col("started") > 0) | (F.col("ended") > 0), F.col("at"))).alias("last"))
    instants = span.where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {every_seconds} SECONDS"))).alias("at"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.sum(F.coalesce(F.col("started") - F.col("ended"), F.lit(0))).over(so_far)
    open_now = instants.join(known, "at", "left").select("at", active.alias("active_sessions"), F.sum("begun").over(so_far).alias("begun"))
    age = F.unix_micros("at") * F.col("active_sessions").cast("decimal(10,0)") - F.col("begun")
    return open_now.select("at", "active_sessions", F.when(
        F.col("active_sessions") > 0, age.cast("double") / F.col("active_sessions") / 1_000_000).alias("avg_active_seconds"))
