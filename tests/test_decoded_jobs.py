"""Jobs that decode topic bodies, checked against record-by-record Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import bruteforce as B
from compare import assert_same_rows, spark_rows
from marquee.plans import landing, metrics, sessions

LAND_JOBS = {
    "user_registration_topic": landing.land_registrations,
    "sign_in_topic": landing.land_sign_ins,
    "sign_out_topic": landing.land_sign_outs,
    "item_view_topic": landing.land_item_views,
    "add_to_cart_topic": landing.land_cart_adds,
    "checkout_to_cart_topic": landing.land_checkouts,
    "movies_catalog_enriched": landing.land_catalog_events,
}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("topic", list(LAND_JOBS))
def test_land_topic(spark, root, topic):
    df = LAND_JOBS[topic](spark, root)
    expected = [tuple(r[c] for c in df.columns) for r in B.land(root, topic)]
    assert_same_rows(spark_rows(df), expected)


def test_registration_windows(spark, root):
    rows = B.land(root, "user_registration_topic")
    cols = ["window_start", "window_end", "window_type", "registration_count"]
    assert_same_rows(spark_rows(metrics.registrations_tumbling(spark, root), cols),
                     B.window_counts(rows, sliding=False))
    assert_same_rows(spark_rows(metrics.registrations_sliding(spark, root), cols),
                     B.window_counts(rows, sliding=True))
    assert_same_rows(spark_rows(metrics.distinct_users_tumbling(spark, root), cols),
                     B.window_counts(rows, sliding=False, distinct=True))
    assert_same_rows(spark_rows(metrics.distinct_users_sliding(spark, root), cols),
                     B.window_counts(rows, sliding=True, distinct=True))


def test_approx_distinct_users_within_bounds(spark, root):
    rows = B.land(root, "user_registration_topic")
    exact = {r[0]: r[3] for r in B.window_counts(rows, sliding=True, distinct=True)}
    approx = {r["window_start"]: r["approx_users"]
              for r in metrics.approx_distinct_users_sliding(spark, root).collect()}
    assert set(approx) == set(exact)
    for w, c in exact.items():
        if c <= 10:
            assert approx[w] == c
        assert abs(approx[w] - c) <= 0.15 * c


def test_daily_item_totals(spark, root):
    sums = defaultdict(float)
    for r in B.land(root, "movies_catalog_enriched"):
        if r["movie_id"] is None or r["parsed_price"] is None or r["event_ts"] is None:
            continue
        day = r["event_ts"].replace(hour=0, minute=0, second=0, microsecond=0)
        sums[(str(r["movie_id"]), day)] += r["parsed_price"]
    expected = [(m, d, d + dt.timedelta(days=1), v) for (m, d), v in sums.items()]
    assert_same_rows(spark_rows(metrics.daily_item_totals(spark, root)), expected)


def test_pair_sessions(spark, root):
    assert_same_rows(spark_rows(sessions.pair_sessions(spark, root)), B.sessions(root))


def test_avg_session_duration(spark, root):
    closed = [(e - s).total_seconds() for _, s, e in B.sessions(root) if e is not None]
    row = sessions.avg_session_duration(spark, root).collect()[0]
    assert row["sessions"] == len(closed)
    assert row["avg_seconds"] == pytest.approx(sum(closed) / len(closed), rel=1e-9)


def test_active_sessions(spark, root):
    ss = B.sessions(root)
    step = dt.timedelta(minutes=15)

    def ceil(t):
        f = B.floor_to(t, 900)
        return f if f == t else f + step
    lo = ceil(min(s for _, s, _ in ss))
    hi = ceil(max(max(s for _, s, _ in ss), max(e for _, _, e in ss if e is not None)))
    got = {r["at"]: r["active_sessions"] for r in sessions.active_sessions(spark, root).collect()}
    t, n = lo, 0
    while t <= hi:
        expected = sum(1 for _, s, e in ss if s <= t and (e is None or e > t))
        assert got[t] == expected, t
        t, n = t + step, n + 1
    assert len(got) == n


def test_late_event_report(spark, root):
    assert_same_rows(spark_rows(landing.late_event_report(spark, root)), B.late_events(root))


def test_registration_windows_minute_batches(spark, root):
    rows = B.land(root, "user_registration_topic")
    expected = B.minute_batch_windows(rows, False) + B.minute_batch_windows(rows, True)
    assert_same_rows(spark_rows(metrics.registration_windows_minute_batches(spark, root)), expected)


def test_frame_reports_agree(spark, root):
    reg = B.registry(root)
    bad, recon = [], defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in B.records(root):
        v = r["value"]
        stats = recon[r["topic"]]
        stats[0] += 1
        if v is not None:
            stats[4].add((r["key"], v))
        if v is None:
            reason = "null_value"
            stats[1] += 1
        elif len(v) <= 5:
            reason = "short_value"
            stats[2] += 1
        else:
            _, ok = B.decode_record(r, reg)
            if not ok:
                stats[3] += 1
            sid = int.from_bytes(v[1:5], "big")
            if v[0] != 0:
                reason = "bad_magic"
            elif r["topic"] not in reg or sid not in reg[r["topic"]]["ids"]:
                reason = "unknown_schema"
            else:
                reason = None if ok else "undecodable"
        if reason:
            bad.append((r["topic"], r["partition"], r["offset"], reason))
    assert_same_rows(spark_rows(landing.bad_frame_report(spark, root)), bad)
    expected = [(t, s[0], s[1], s[2], s[3], s[0] - s[1] - s[2] - s[3], len(s[4]))
                for t, s in recon.items()]
    assert_same_rows(spark_rows(landing.topic_reconciliation(spark, root)), expected)


def _latest_catalog(root):
    from compare import duck
    from marquee.plans.catalog import LATEST_CATALOG_SQL
    return {r[0]: r[2] for r in duck(root).execute(LATEST_CATALOG_SQL).fetchall()}


def _carts(root):
    carts = {r["cart_id"]: r["item_id"] for r in B.table(root, "stored_carts")}
    first = {}
    for r in B.land(root, "add_to_cart_topic"):
        if r["cart_id"] is None or r["item_id"] is None:
            continue
        k = (r["broker_timestamp"], r["partition"], r["offset"])
        if r["cart_id"] not in first or k < first[r["cart_id"]][0]:
            first[r["cart_id"]] = (k, r["item_id"])
    for c, (_, item) in first.items():
        carts.setdefault(c, item)
    return carts


def _resolve(item, catalog):
    if item is None or not item.isdigit() or not item.isascii():
        return None, "bad_item"
    m = int(item)
    return (m, None) if m in catalog else (None, "no_movie")


def test_price_and_unmatched_checkouts(spark, root):
    from marquee.plans import sales
    catalog, carts = _latest_catalog(root), _carts(root)
    priced, unmatched = [], []
    for r in B.land(root, "checkout_to_cart_topic"):
        c = r["cart_id"]
        if c is None or c not in carts:
            unmatched.append((r["partition"], r["offset"], c, "no_cart"))
            continue
        movie, reason = _resolve(carts[c], catalog)
        if reason:
            unmatched.append((r["partition"], r["offset"], c, reason))
        else:
            priced.append((r["partition"], r["offset"], r["user_id"], c, movie, catalog[movie], r["event_ts"]))
    assert_same_rows(spark_rows(sales.price_checkouts(spark, root)), priced)
    assert_same_rows(spark_rows(sales.unmatched_checkouts(spark, root)), unmatched)
    totals = defaultdict(lambda: [0.0, 0])
    for p in priced:
        totals[p[4]][0] += p[5]
        totals[p[4]][1] += 1
    assert_same_rows(spark_rows(sales.checkout_sales(spark, root)),
                     [(m, v[0], v[1]) for m, v in totals.items()])


def test_orphans_and_topic_latest(spark, root):
    from marquee.plans import sales
    catalog = _latest_catalog(root)
    counts = defaultdict(lambda: [0, 0])
    for i, topic in enumerate(("item_view_topic", "add_to_cart_topic")):
        for r in B.land(root, topic):
            if r["item_id"] is not None and _resolve(r["item_id"], catalog)[1] is not None:
                counts[r["item_id"]][i] += 1
    assert_same_rows(spark_rows(sales.orphan_item_refs(spark, root)),
                     [(k, v[0], v[1]) for k, v in counts.items()])
    latest = {}
    for r in B.land(root, "movies_catalog_enriched"):
        if r["movie_id"] is None:
            continue
        k = (r["broker_timestamp"], r["partition"], r["offset"])
        if r["movie_id"] not in latest or k > latest[r["movie_id"]][0]:
            latest[r["movie_id"]] = (k, (r["movie_id"], r["title"], r["parsed_price"], r["event_time"]))
    assert_same_rows(spark_rows(sales.catalog_topic_latest(spark, root)), [v for _, v in latest.values()])


def test_cart_statuses_and_segments_inputs(spark, root):
    from marquee.plans import users
    stored = {r["cart_id"] for r in B.table(root, "stored_carts")}
    rows = sorted(B.land(root, "add_to_cart_topic"),
                  key=lambda r: (r["broker_timestamp"], r["partition"], r["offset"]))
    seen, expected = set(), []
    for r in rows:
        fields = [r[f] for f in ("user_id", "event_name", "timestamp", "item_id", "cart_id")]
        if any(v is None for v in fields):
            status = "null_field"
        elif r["cart_id"] in stored or r["cart_id"] in seen:
            status = "duplicate_cart"
        else:
            status = "inserted"
        if status != "null_field":
            seen.add(r["cart_id"])
        expected.append((r["partition"], r["offset"], r["cart_id"], r["user_id"], r["event_name"],
                         r["timestamp"], r["item_id"], status))
    assert_same_rows(spark_rows(users.store_cart_events(spark, root)), expected)


def test_movie_funnel(spark, root):
    from marquee.plans import sales
    catalog = _latest_catalog(root)
    counts = defaultdict(lambda: [0, 0, 0, 0.0])
    for i, topic in enumerate(("item_view_topic", "add_to_cart_topic")):
        for r in B.land(root, topic):
            movie, reason = _resolve(r["item_id"], catalog) if r["item_id"] is not None else (None, "x")
            if reason is None:
                counts[movie][i] += 1
    for r in spark_rows(sales.price_checkouts(spark, root), ["movie_id", "purchase_amount"]):
        counts[r[0]][2] += 1
        counts[r[0]][3] += r[1]
    expected = [(m, *counts[m]) for m in catalog]
    got = spark_rows(sales.movie_funnel(spark, root), ["movie_id", "views", "cart_adds", "checkouts", "revenue"])
    assert_same_rows(got, expected)


def test_customer_segments(spark, root):
    from marquee.plans import segments
    kinds = {"user_registration_topic": 0, "sign_in_topic": 1, "sign_out_topic": 1,
             "item_view_topic": 2, "add_to_cart_topic": 3, "checkout_to_cart_topic": 4}
    counts = defaultdict(lambda: [0, 0, 0, 0, 0])
    for topic, k in kinds.items():
        for r in B.land(root, topic):
            if r["user_id"] is not None:
                counts[r["user_id"]][k] += 1
    for r in B.table(root, "stored_users"):
        counts[r["user_id"]]
    expected = []
    for user, (reg, sio, views, adds, checkouts) in counts.items():
        segment = ("loyal_buyer" if checkouts >= 3 else "buyer" if checkouts else
                   "cart_abandoner" if adds else "browser" if views else
                   "signed_in_only" if sio else "registered_inactive")
        expected.append((user, reg, sio, views, adds, checkouts, segment))
    cols = ["user_id", "registrations", "sign_ins_outs", "views", "cart_adds", "checkouts", "segment"]
    assert_same_rows(spark_rows(segments.customer_segments(spark, root), cols), expected)


CONFORM_COLUMNS = ["topic", "partition", "offset", "user_id", "event_name", "timestamp", "event_ts", "age",
                   "masked_email", "preferred_language", "item_id", "cart_id", "payment_method"]
USER_TOPIC_FIELDS = {
    "user_registration_topic": ["user_id", "event_name", "timestamp", "age", "masked_email", "preferred_language"],
    "sign_in_topic": ["user_id", "event_name", "timestamp"],
    "sign_out_topic": ["user_id", "event_name", "timestamp"],
    "item_view_topic": ["user_id", "event_name", "timestamp", "item_id"],
    "add_to_cart_topic": ["user_id", "event_name", "timestamp", "item_id", "cart_id"],
    "checkout_to_cart_topic": ["user_id", "event_name", "timestamp", "cart_id", "payment_method"],
}
NAMES = {"user_registration_topic": "consumer_registration", "sign_in_topic": "sign_in",
         "sign_out_topic": "sign_out", "item_view_topic": "item_view", "add_to_cart_topic": "add_to_cart",
         "checkout_to_cart_topic": "checkout_to_cart"}


def test_conform_and_violations(spark, root):
    conformed, violations = [], []
    for topic, fields in USER_TOPIC_FIELDS.items():
        for r in B.land(root, topic):
            row = {c: r.get(c) for c in CONFORM_COLUMNS}
            row["topic"] = topic
            conformed.append(tuple(row[c] for c in CONFORM_COLUMNS))
            if all(r.get(f) is None for f in fields):
                continue
            if any(r.get(f) is None for f in fields):
                rule = "null_field"
            elif r["event_name"] != NAMES[topic]:
                rule = "wrong_event_name"
            elif r["event_ts"] is None:
                rule = "bad_timestamp"
            elif topic == "checkout_to_cart_topic" and r["payment_method"] not in ("Cash", "Card"):
                rule = "bad_payment"
            else:
                continue
            violations.append((topic, r["partition"], r["offset"], rule))
    assert_same_rows(spark_rows(landing.conform_user_events(spark, root)), conformed)
    assert_same_rows(spark_rows(landing.event_contract_violations(spark, root)), violations)


def test_decode_with_latest_schema(spark, root):
    reg = B.registry(root)
    names = B.fields_of(reg, "item_view_topic")
    expected = []
    for r in B.records(root, "item_view_topic"):
        rec, _ = B.decode_record(r, reg, use_header=False)
        expected.append((r["partition"], r["offset"], *[None if rec is None else rec[n] for n in names]))
    assert_same_rows(spark_rows(landing.decode_with_latest_schema(spark, root)), expected)


def test_payment_mix_daily(spark, root):
    from marquee.plans import sales
    catalog, carts = _latest_catalog(root), _carts(root)
    mix = defaultdict(lambda: [0, 0, 0.0])
    for r in B.land(root, "checkout_to_cart_topic"):
        if r["event_ts"] is None:
            continue
        k = (r["event_ts"].date(), r["payment_method"])
        mix[k][0] += 1
        c = r["cart_id"]
        if c is not None and c in carts:
            movie, reason = _resolve(carts[c], catalog)
            if reason is None:
                mix[k][1] += 1
                mix[k][2] += catalog[movie]
    assert_same_rows(spark_rows(sales.payment_mix_daily(spark, root)),
                     [(d, p, *v) for (d, p), v in mix.items()])


def test_catalog_topic_drift(spark, root):
    from compare import duck
    from marquee.plans import sales
    from marquee.plans.catalog import LATEST_CATALOG_SQL
    files = {r[0]: (r[1], r[2]) for r in duck(root).execute(LATEST_CATALOG_SQL).fetchall()}
    topic = {}
    for r in B.land(root, "movies_catalog_enriched"):
        if r["movie_id"] is None:
            continue
        k = (r["broker_timestamp"], r["partition"], r["offset"])
        if r["movie_id"] not in topic or k > topic[r["movie_id"]][0]:
            topic[r["movie_id"]] = (k, (r["title"], r["parsed_price"]))
    expected = []
    for m in set(files) | set(topic):
        f, t = files.get(m), topic.get(m, (None, None))[1]
        if t is None:
            drift = "missing_on_topic"
        elif f is None:
            drift = "missing_in_files"
        else:
            dt_, dp = f[0] != t[0], f[1] != t[1]
            drift = "title_and_price" if dt_ and dp else "title" if dt_ else "price" if dp else None
        if drift:
            expected.append((m, drift))
    got = spark_rows(sales.catalog_topic_drift(spark, root), ["movie_id", "drift"])
    assert_same_rows(got, expected)
