"""Email masking and event-time parsing against plain-Python rules on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.text import CATALOG_EVENT_TIME, ISO_EVENT_TIME, mask_email, parse_utc_time

# Generated addresses and times are made up for the test.
EMAIL_TEXT = st.text(alphabet=st.sampled_from(list("ab@.éñ Z1-_")), max_size=12)


def python_mask(email):
    if email is None:
        return None
    if email.count("@") != 1 or email.startswith("@"):
        return "invalid_email"
    return email[0] + "***@" + email.split("@", 1)[1]


def python_time(text, pattern, fmt_with, fmt_without):
    if text is None or not re.match(pattern.replace(r"\z", r"\Z"), text):
        return None
    try:
        return dt.datetime.strptime(text, fmt_with if "." in text[10:] else fmt_without)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), EMAIL_TEXT), min_size=1, max_size=60))
def test_mask_email_matches_rule(spark, emails):
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = [r[0] for r in df.select(mask_email(F.col("email"))).collect()]
    assert got == [python_mask(e) for e in emails]


DIGITS = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")


@st.composite
def iso_like(draw):
    year = draw(st.sampled_from(["2025", "2024", "0999"]))
    parts = [year, "-", draw(DIGITS), "-", draw(DIGITS), draw(st.sampled_from(["T", " "])),
             draw(DIGITS), ":", draw(DIGITS), ":", draw(DIGITS)]
    frac = draw(st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=7).map(lambda d: "." + d)))
    return "".join(parts) + frac + draw(st.sampled_from(["", "", "\n", "\r"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(iso_like(), min_size=1, max_size=60))
def test_time_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_utc_time(F.col("t"), ISO_EVENT_TIME).alias("iso"),
                    parse_utc_time(F.col("t"), CATALOG_EVENT_TIME).alias("cat")).collect()
    for text, row in zip(texts, got):
        iso = python_time(text, ISO_EVENT_TIME, "%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S")
        cat = python_time(text, CATALOG_EVENT_TIME, "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S")
        assert row["iso"] == iso, text
        assert row["cat"] == cat, text
