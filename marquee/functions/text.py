"""Text rules shared by the jobs: email masking and time text.

All of these are built-in Spark expressions (regular expressions, ``try_cast``,
``date_format``), evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_EMAIL = "invalid_email"

# Zoneless ISO time text of user events: date, 'T', time, optional 1-6 digit fraction.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Publish time text of catalog events: date, space, time in whole seconds.
CATALOG_EVENT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def mask_email(email: Column) -> Column:
    """First character, ``***@`` and the domain.

    Null stays null.  An address without exactly one ``@`` or with nothing
    before it becomes ``invalid_email``.  No trimming or case change: the
    first code point is kept as typed.
    """
    at_count = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    valid = (at_count == 1) & ~email.startswith("@")
    masked = F.concat(F.substring(email, 1, 1), F.lit("***@"), F.substring_index(email, "@", -1))
    return F.when(email.isNull(), F.lit(None).cast("string")) \
        .when(valid, masked).otherwise(F.lit(INVALID_EMAIL))


def parse_utc_time(text: Column, pattern: str) -> Column:
    """Read time text as a UTC timestamp when it matches ``pattern`` and is a real
    time (no 30 February or hour 25); null otherwise."""
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def iso_event_time(ts: Column) -> Column:
    """UTC time as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, dot and fraction left out when zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")) \
        .when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def catalog_event_time(ts: Column) -> Column:
    """UTC time as ``yyyy-MM-dd HH:mm:ss`` (whole seconds)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
