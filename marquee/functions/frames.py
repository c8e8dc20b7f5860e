"""Message frame columns.

A framed value is one magic byte, a 4-byte big-endian schema id and the Avro
body.  These are plain Spark expressions (binary ``substring``, ``hex`` and
``conv``), so splitting stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _unsigned(raw: Column) -> Column:
    return F.conv(F.hex(raw), 16, 10).cast("bigint")


def magic_byte(value: Column) -> Column:
    """First byte as 0-255; null for a null or empty value."""
    return F.when(F.length(value) >= 1, _unsigned(F.substring(value, 1, 1)).cast("int"))


def schema_id(value: Column) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer; null when the value is null or
    shorter than 5 bytes."""
    return F.when(F.length(value) >= HEADER_BYTES, _unsigned(F.substring(value, 2, 4)))


def body(value: Column) -> Column:
    """Bytes after the header: empty for values of 5 bytes or fewer, null for null."""
    return F.substring(value, HEADER_BYTES + 1, 2147483647)


def is_short(value: Column) -> Column:
    """True for a non-null value too short to carry a body."""
    return value.isNotNull() & (F.length(value) <= HEADER_BYTES)
