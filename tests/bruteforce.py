"""Plain-Python versions of the decoding jobs, written record by record for tests.

They read the Parquet tables with pyarrow and loop over rows, so they share no
code with the Spark jobs beyond the rules they implement.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
CATALOG_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
CATALOG_TOPIC = "movies_catalog_enriched"


class Bad(Exception):
    pass


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _varint(s: io.BytesIO, limit: int) -> int:
    n, shift = 0, 0
    for _ in range(limit):
        b = s.read(1)
        if not b:
            raise Bad("eof")
        n |= (b[0] & 0x7F) << shift
        shift += 7
        if b[0] < 0x80:
            return n
    raise Bad("long varint")


def _zigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    return (n >> 1) ^ -(n & 1)


def _read(s: io.BytesIO, t: str):
    if t == "long":
        return _zigzag(_varint(s, 10), 64)
    if t == "int":
        return _zigzag(_varint(s, 5), 32)
    if t == "string":
        n = _zigzag(_varint(s, 10), 64)
        raw = s.read(n) if n >= 0 else None
        if raw is None or len(raw) != n:
            raise Bad("short string")
        return raw.decode("utf-8", "replace")
    if t == "float":
        raw = s.read(4)
        if len(raw) != 4:
            raise Bad("short float")
        return struct.unpack("<f", raw)[0]
    if t == "null":
        return None
    raise Bad(t)


def decode(body: bytes, schema_json: str) -> dict:
    s = io.BytesIO(body)
    out = {}
    for f in json.loads(schema_json)["fields"]:
        t = f["type"]
        if isinstance(t, list):
            i = _zigzag(_varint(s, 10), 64)
            if not 0 <= i < len(t):
                raise Bad("branch")
            out[f["name"]] = _read(s, t[i])
        else:
            out[f["name"]] = _read(s, t)
    return out


def registry(root: str) -> dict[str, dict]:
    """topic -> {"ids": {id: json}, "latest": id}"""
    out: dict[str, dict] = {}
    for r in table(root, "schema_registry"):
        topic = r["subject"][: -len("-value")]
        e = out.setdefault(topic, {"ids": {}, "latest": None, "v": -1})
        e["ids"][r["schema_id"]] = r["schema"]
        if r["version"] > e["v"]:
            e["v"], e["latest"] = r["version"], r["schema_id"]
    return out


def records(root: str, topic: str | None = None) -> list[dict]:
    seen, out = set(), []
    for r in table(root, "topic_messages"):
        if topic is not None and r["topic"] != topic:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def parse_time(text, catalog: bool):
    if text is None:
        return None
    if catalog:
        if not CATALOG_TIME.match(text):
            return None
        fmt = "%Y-%m-%d %H:%M:%S"
    else:
        if not ISO.match(text):
            return None
        fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def decode_record(r: dict, reg: dict, use_header: bool = True):
    """(fields or None, decoded flag)"""
    v = r["value"]
    entry = reg.get(r["topic"])
    if v is None:
        return None, None
    if entry is None or len(v) <= 5:
        return None, False
    sid = int.from_bytes(v[1:5], "big")
    schema = entry["ids"][entry["latest"]]
    if use_header and sid in entry["ids"]:
        schema = entry["ids"][sid]
    try:
        return decode(v[5:], schema), True
    except Bad:
        return None, False


def fields_of(reg: dict, topic: str) -> list[str]:
    e = reg[topic]
    return [f["name"] for f in json.loads(e["ids"][e["latest"]])["fields"]]


def land(root: str, topic: str) -> list[dict]:
    reg = registry(root)
    names = fields_of(reg, topic)
    out = []
    for r in records(root, topic):
        rec, _ = decode_record(r, reg)
        row = {"partition": r["partition"], "offset": r["offset"],
               "broker_timestamp": r["timestamp"].astimezone(UTC).replace(tzinfo=None)}
        for n in names:
            row[n] = None if rec is None else rec.get(n)
        t = row.get("event_time") if topic == CATALOG_TOPIC else row.get("timestamp")
        row["event_ts"] = parse_time(t, topic == CATALOG_TOPIC)
        out.append(row)
    return out


def floor_to(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = int(ts.replace(tzinfo=UTC).timestamp() // seconds * seconds)
    return dt.datetime.fromtimestamp(epoch, UTC).replace(tzinfo=None)


def hour_windows(ts: dt.datetime, sliding: bool) -> list[dt.datetime]:
    if not sliding:
        return [floor_to(ts, 3600)]
    last = floor_to(ts, 900)
    return [last - dt.timedelta(minutes=15 * i) for i in range(4)]


def window_counts(rows: list[dict], sliding: bool, distinct: bool = False) -> list[tuple]:
    groups: dict = defaultdict(list)
    for r in rows:
        if r["event_ts"] is None or (distinct and r["user_id"] is None):
            continue
        for s in hour_windows(r["event_ts"], sliding):
            groups[s].append(r["user_id"])
    label = "sliding" if sliding else "tumbling"
    return [(s, s + dt.timedelta(hours=1), label, len(set(v)) if distinct else len(v))
            for s, v in groups.items()]


def sessions(root: str) -> list[tuple]:
    ev = []
    for topic, kind in (("sign_in_topic", 0), ("sign_out_topic", 1)):
        for r in land(root, topic):
            if r["user_id"] is not None and r["event_ts"] is not None:
                ev.append((r["user_id"], r["event_ts"], kind))
    ev.sort()
    out, open_start, cur_user = [], None, None
    for user, ts, kind in ev:
        if user != cur_user:
            if open_start is not None:
                out.append((cur_user, open_start, None))
            cur_user, open_start = user, None
        if kind == 0 and open_start is None:
            open_start = ts
        elif kind == 1 and open_start is not None:
            out.append((user, open_start, ts))
            open_start = None
    if open_start is not None:
        out.append((cur_user, open_start, None))
    return out


def late_events(root: str) -> list[tuple]:
    out = []
    reg = registry(root)
    for topic in reg:
        rows = [r for r in land(root, topic) if r["event_ts"] is not None]
        rows.sort(key=lambda r: (r["broker_timestamp"], r["partition"], r["offset"]))
        seen = None
        for r in rows:
            if seen is not None:
                wm = seen - dt.timedelta(minutes=10)
                if r["event_ts"] < wm:
                    out.append((topic, r["partition"], r["offset"], r["event_ts"], wm,
                                (wm - r["event_ts"]).total_seconds()))
            seen = r["event_ts"] if seen is None else max(seen, r["event_ts"])
    return out


def minute_batch_windows(rows: list[dict], sliding: bool) -> list[tuple]:
    rows = [r for r in rows if r["event_ts"] is not None]
    batches: dict = defaultdict(list)
    for r in rows:
        batches[r["broker_timestamp"].replace(second=0, microsecond=0)].append(r)
    counts: dict = defaultdict(int)
    seen = None
    for b in sorted(batches):
        wm = None if seen is None else seen - dt.timedelta(minutes=10)
        for r in batches[b]:
            for s in hour_windows(r["event_ts"], sliding):
                if wm is None or s + dt.timedelta(hours=1) > wm:
                    counts[s] += 1
        bmax = max(r["event_ts"] for r in batches[b])
        seen = bmax if seen is None else max(seen, bmax)
    final = max(r["event_ts"] for r in rows) - dt.timedelta(minutes=10)
    label = "sliding" if sliding else "tumbling"
    return [(s, s + dt.timedelta(hours=1), label, c) for s, c in counts.items()
            if s + dt.timedelta(hours=1) <= final]
