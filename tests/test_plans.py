"""Physical plan properties: pushdown, pruning, no per-row Python, no needless shuffles."""

from __future__ import annotations

import pytest
from marquee.plans import catalog, landing, metrics, sales, sessions, users

BATCH_JOBS = [landing.land_registrations, landing.conform_user_events, landing.topic_reconciliation,
              metrics.registration_metrics, metrics.daily_item_totals, sales.price_checkouts,
              sessions.pair_sessions, catalog.latest_catalog, users.registration_events]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_row_at_a_time_python(spark, sf, job):
    plan = plan_text(job(spark, sf))
    assert "BatchEvalPython" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf):
    df = landing.land_registrations(spark, sf)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user_registration_topic)]" in formatted
    # Only the four needed columns are read: not key, broker time or timestampType.
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in formatted


@pytest.mark.parametrize("job, topics", [(metrics.registration_metrics, 1), (metrics.registrations_tumbling, 1),
                                         (metrics.daily_item_totals, 1), (landing.conform_user_events, 1)])
def test_records_are_decoded_once(spark, sf, job, topics):
    assert plan_text(job(spark, sf)).count("ArrowEvalPython") == topics


def test_hot_key_aggregations_combine_map_side(spark, sf):
    """Per-key picks and counts aggregate partially before their shuffle."""
    plan = plan_text(sales.checkout_sales(spark, sf))
    assert "partial_sum" in plan and "partial_count" in plan


def test_catalog_lines_are_read_twice_at_most(spark, sf):
    assert plan_text(catalog.latest_catalog(spark, sf)).count("FileScan parquet") <= 2
