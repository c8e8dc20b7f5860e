"""Jobs over sign-up forms and the stored user and cart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.events import event_messages
from marquee.functions.text import mask_email
from marquee.operators import landing as L
from marquee.operators import users as U
from marquee.operators.catalog import list_item_ids
from marquee.operators.sampling import DEFAULT_K, sample_rows
from marquee.plans.landing import _inputs
from marquee.session import new_run_dir, use_utc
from marquee.sources.registry import load_subjects
from marquee.sources.sinks import append_table, write_quarantine, write_topic
from marquee.sources.tables import read_table, schema_registry


def _signups(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "signups")


def mask_emails(spark: SparkSession, root: str) -> DataFrame:
    """Masked email of every sign-up: first character, ***@ and the domain."""
    return _signups(spark, root).select("signup_id", mask_email(F.col("email")).alias("masked_email"))


def registration_events(spark: SparkSession, root: str) -> DataFrame:
    """Registration event rows for every sign-up."""
    return U.registration_events(_signups(spark, root))


def signup_validation(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups breaking the registration contract, written to a quarantine table."""
    return write_quarantine(spark, U.signup_violations(_signups(spark, root)), "signup_violations")


def register_users(spark: SparkSession, root: str, users_table: str | None = None) -> DataFrame:
    """New users from sign-ups, appended to the user table; returns the appended rows.

    The user table is read for existing ids; stored rows are never changed.
    Without ``users_table`` the stored users of ``root`` are the existing
    table and the new rows go to a fresh folder below the shared folder.
    """
    signups = _signups(spark, root)
    if users_table is None:
        existing = read_table(spark, root, "stored_users")
        target = new_run_dir(spark, "tables/stored_users_appended")
    else:
        existing, target = spark.read.parquet(users_table), users_table
    fresh = U.new_users(signups, existing)
    staged = new_run_dir(spark, "staging/new_users")
    fresh.write.parquet(staged)
    rows = spark.read.parquet(staged)
    append_table(rows, target)
    return rows


def store_cart_events(spark: SparkSession, root: str, carts_table: str | None = None,
                      rejects_table: str | None = None) -> DataFrame:
    """Status of every add-to-cart record.

    Inserted rows are appended to the cart table.  Rejected ones go to a
    quarantine table with their reason: ``rejects_table``, or a fresh folder
    below the shared folder.
    """
    messages, subjects = _inputs(spark, root, [L.CART_TOPIC])
    adds = L.land_topic(messages, subjects, L.CART_TOPIC, extra=("timestamp",))
    existing = read_table(spark, root, "stored_carts") if carts_table is None else spark.read.parquet(carts_table)
    target = carts_table or new_run_dir(spark, "tables/stored_carts_appended")
    staged = new_run_dir(spark, "staging/cart_statuses")
    U.cart_statuses(adds, existing).write.parquet(staged)
    rows = spark.read.parquet(staged)
    append_table(rows.where(F.col("status") == "inserted")
                 .select("cart_id", "user_id", "event_name", "timestamp", "item_id"), target)
    append_table(rows.where(F.col("status") != "inserted"), rejects_table or new_run_dir(spark, "quarantine/cart_events"))
    return rows


def registration_messages(signups: DataFrame, schema_json: str, schema_id: int) -> DataFrame:
    """Framed registration messages keyed by a fresh random UUID, for complete sign-ups."""
    complete = signups.where(F.col("user_id").isNotNull() & F.col("age").isNotNull()
                             & F.col("email").isNotNull() & F.col("preferred_language").isNotNull())
    return event_messages(U.registration_events(complete), L.REGISTRATION_TOPIC, schema_json, schema_id,
                          keep=("signup_id",))


def registration_publish(spark: SparkSession, root: str, topic_path: str | None = None,
                         fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish complete sign-ups as registration messages; returns signup_id, key and value."""
    signups = _signups(spark, root)
    subject = load_subjects(schema_registry(spark, root), [L.REGISTRATION_TOPIC])[L.REGISTRATION_TOPIC]
    sid = subject.latest_id
    staged = new_run_dir(spark, "staging/registration_messages")
    registration_messages(signups, subject.schemas[sid], sid).write.parquet(staged)
    messages = spark.read.parquet(staged)
    target = topic_path or new_run_dir(spark, f"topics/{L.REGISTRATION_TOPIC}")
    write_topic(messages, L.REGISTRATION_TOPIC, target, fmt, options)
    return messages


def sample_items(spark: SparkSession, root: str, k: int = DEFAULT_K, seed: int = 0) -> DataFrame:
    """k catalog item id rows drawn uniformly (repeats in the catalog kept as separate rows)."""
    use_utc(spark)
    lines = read_table(spark, root, "catalog_lines")
    population = list_item_ids(lines, keep=["line_id"])
    return sample_rows(population, ["line_id"], k, seed).select("item_id")


def sample_users(spark: SparkSession, root: str, k: int = DEFAULT_K, seed: int = 0) -> DataFrame:
    """k stored user ids drawn uniformly."""
    users = read_table(spark, root, "stored_users").select("user_id")
    return sample_rows(users, ["user_id"], k, seed)


def sample_carts(spark: SparkSession, root: str, k: int = DEFAULT_K, seed: int = 0) -> DataFrame:
    """k stored cart ids drawn uniformly."""
    carts = read_table(spark, root, "stored_carts").select("cart_id")
    return sample_rows(carts, ["cart_id"], k, seed)


# Reference SQL (DuckDB) over the same tables.
_MASK_SQL = """CASE WHEN {e} IS NULL THEN NULL
     WHEN length({e}) - length(replace({e}, '@', '')) = 1 AND NOT starts_with({e}, '@')
     THEN substring({e}, 1, 1) || '***@' || split_part({e}, '@', 2)
     ELSE 'invalid_email' END"""

_ISO_SQL = """CASE WHEN strftime({t} AT TIME ZONE 'UTC', '%f') = '000000'
     THEN strftime({t} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
     ELSE strftime({t} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END"""

MASKED_EMAILS_SQL = f"SELECT signup_id, {_MASK_SQL.format(e='email')} AS masked_email FROM signups"

REGISTRATION_EVENTS_SQL = f"""
SELECT signup_id, user_id, 'consumer_registration' AS event_name,
       {_ISO_SQL.format(t='submitted_at')} AS timestamp, age,
       {_MASK_SQL.format(e='email')} AS masked_email, preferred_language
FROM signups
"""

SIGNUP_VIOLATIONS_SQL = f"""
SELECT signup_id, user_id, reason FROM (
    SELECT signup_id, user_id,
           CASE WHEN user_id IS NULL OR email IS NULL OR age IS NULL OR preferred_language IS NULL
                THEN 'null_field'
                WHEN {_MASK_SQL.format(e='email')} = 'invalid_email' THEN 'invalid_email'
                WHEN age < 18 OR age > 70 THEN 'age_out_of_range'
                WHEN preferred_language NOT IN ('English', 'Spanish', 'French', 'German', 'Chinese')
                THEN 'unknown_language' END AS reason
    FROM signups)
WHERE reason IS NOT NULL
"""

NEW_USERS_SQL = f"""
SELECT user_id, age, {_MASK_SQL.format(e='email')} AS masked_email, preferred_language,
       {_ISO_SQL.format(t='submitted_at')} AS timestamp
FROM signups s
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_users u WHERE u.user_id = s.user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at, signup_id) = 1
"""
