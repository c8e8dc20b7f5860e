"""Jobs whose result SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from marquee.plans import catalog, landing, users

CASES = [
    ("list_item_ids", catalog.list_item_ids, catalog.ITEM_IDS_SQL),
    ("catalog_to_staging", catalog.staged_rows, catalog.STAGED_CATALOG_SQL),
    ("latest_catalog", catalog.latest_catalog, catalog.LATEST_CATALOG_SQL),
    ("catalog_rejects", catalog.catalog_rejects, catalog.CATALOG_REJECTS_SQL),
    ("mask_email", users.mask_emails, users.MASKED_EMAILS_SQL),
    ("registration_events", users.registration_events, users.REGISTRATION_EVENTS_SQL),
    ("signup_validation", users.signup_validation, users.SIGNUP_VIOLATIONS_SQL),
    ("register_users", users.register_users, users.NEW_USERS_SQL),
    ("split_frames", landing.split_frames, landing.FRAME_PARTS_SQL),
    ("schema_usage", landing.schema_usage, landing.SCHEMA_USAGE_SQL),
    ("dedupe_messages", landing.dedupe_messages, landing.DISTINCT_PAYLOADS_SQL),
    ("catalog_price_changes", catalog.catalog_price_changes, catalog.PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    df = job(spark, root)
    con = duck(root)
    assert_same_rows(spark_rows(df), duck_rows(con, sql, df.columns))
