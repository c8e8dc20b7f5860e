"""Shaping rows into user event records and framed messages, driven by the event contracts.

Each user event kind has a fixed field list (its contract).  Shaping keeps
exactly those fields: extra input columns are dropped, missing ones become
null, ``event_name`` is set to the kind's name and ``timestamp`` is written as
zoneless ISO text.  Add-to-cart events get a fresh cart id when the input has
none.  The shaped rows encode against the kind's registered schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.avro import encode_frames
from marquee.functions.text import iso_event_time, mask_email
from marquee.operators.landing import CART_TOPIC, EVENT_NAMES, REGISTRATION_TOPIC, USER_EVENT_FIELDS

# Spark types of the contract fields.
FIELD_TYPES = {"user_id": "bigint", "event_name": "string", "timestamp": "string", "age": "int",
               "masked_email": "string", "preferred_language": "string", "item_id": "string",
               "cart_id": "string", "payment_method": "string"}


def shape_events(rows: DataFrame, topic: str, time_col: str = "event_time",
                 keep: tuple = ()) -> DataFrame:
    """Rows shaped to the event contract of ``topic``, after the ``keep`` columns.

    ``time_col`` is a timestamp column written as the event's ``timestamp``
    text.  For registrations an ``email`` column, when present, is masked into
    ``masked_email`` and never kept.
    """
    cols = set(rows.columns)
    out: list[Column] = []
    for field in USER_EVENT_FIELDS[topic]:
        if field == "event_name":
            value = F.lit(EVENT_NAMES[topic])
        elif field == "timestamp":
            value = iso_event_time(F.col(time_col)) if time_col in cols else F.lit(None)
        elif field == "masked_email" and topic == REGISTRATION_TOPIC and "email" in cols:
            value = mask_email(F.col("email"))
        elif field == "cart_id" and topic == CART_TOPIC and field not in cols:
            value = F.expr("uuid()")
        else:
            value = F.col(field) if field in cols else F.lit(None)
        out.append(value.cast(FIELD_TYPES[field]).alias(field))
    return rows.select(*keep, *out)


def event_messages(shaped: DataFrame, topic: str, schema_json: str, schema_id: int,
                   keep: tuple = ()) -> DataFrame:
    """Framed messages of shaped events, keyed by a fresh random UUID each."""
    record = F.struct(*USER_EVENT_FIELDS[topic])
    return shaped.select(*keep, F.expr("uuid()").cast("binary").alias("key"),
                         encode_frames(record, schema_json, schema_id).alias("value"))
