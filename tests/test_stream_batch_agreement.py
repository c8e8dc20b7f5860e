"""Streaming jobs over the whole topic read as one stream equal their batch counterparts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from marquee.plans import landing, metrics, sales, sessions, streams


def test_registration_metrics_stream(spark, sf):
    regs = landing.land_registrations(spark, sf).where("event_ts IS NOT NULL")
    final_wm = regs.agg(F.max("event_ts")).collect()[0][0] - dt.timedelta(minutes=10)
    cols = ["window_start", "window_end", "window_type", "registration_count"]
    for distinct, batch_job in ((False, metrics.registration_metrics),
                                (True, None)):
        if batch_job is None:
            batch = metrics.distinct_users_tumbling(spark, sf).unionByName(
                metrics.distinct_users_sliding(spark, sf))
        else:
            batch = batch_job(spark, sf)
        expected = spark_rows(batch.where(F.col("window_end") <= F.lit(final_wm)), cols)
        got = streams.registration_window_metrics(spark, sf, distinct=distinct)
        assert_same_rows(spark_rows(got, cols), expected)


def test_daily_totals_stream(spark, sf):
    cols = ["movie_id", "window_start", "window_end", "total_sales"]
    assert_same_rows(spark_rows(streams.movie_daily_list_totals(spark, sf), cols),
                     spark_rows(metrics.daily_item_totals(spark, sf), cols))


def test_checkout_sales_stream(spark, sf):
    cols = ["movie_id", "total_sales", "checkouts"]
    assert_same_rows(spark_rows(streams.checkout_sales_stream(spark, sf), cols),
                     spark_rows(sales.checkout_sales(spark, sf), cols))


def test_session_stream(spark, sf):
    assert_same_rows(spark_rows(streams.session_metrics_stream(spark, sf)),
                     spark_rows(sessions.pair_sessions(spark, sf)))


def test_topics_to_tables_loads_landing_rows(spark, sf):
    report = {r["topic"]: r for r in streams.topics_to_tables(spark, sf).collect()}
    jobs = {"user_registration_topic": landing.land_registrations, "sign_in_topic": landing.land_sign_ins,
            "sign_out_topic": landing.land_sign_outs, "item_view_topic": landing.land_item_views,
            "add_to_cart_topic": landing.land_cart_adds, "checkout_to_cart_topic": landing.land_checkouts,
            "movies_catalog_enriched": landing.land_catalog_events}
    for topic, job in jobs.items():
        df = job(spark, sf)
        fields = [c for c in df.columns if c not in ("partition", "offset", "event_ts")]
        all_null = F.lit(True)
        for c in fields:
            all_null = all_null & F.col(c).isNull()
        assert report[topic]["rows_loaded"] == df.count()
        assert report[topic]["null_records"] == df.where(all_null).count()
