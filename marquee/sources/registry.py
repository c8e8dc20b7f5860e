"""Schema registry lookups.

A registry holds a handful of schema versions per subject.  A decoder needs
the schema text when the plan is built (as ``from_avro`` does), so the
versions of the requested subjects are read once on the driver.  A registry
grows with releases of the producers, not with their messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subject_of(topic: str) -> str:
    """The value subject a topic's schemas are registered under."""
    return f"{topic}-value"
