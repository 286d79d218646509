"""Time expressions for the event feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The form of an event time: date, "T", time to the second, up to six digits of a fraction, and UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)\z"


def iso_instant(c: str | Column) -> Column:
    """An ISO-8601 instant in UTC (``+00:00`` or ``Z``, optional fraction) as a timestamp.

    Text of any other form gives null instead of failing the job. The form is checked first, since
    a cast alone would complete a bare year to its first day and a bare time to today.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.rlike(col, F.lit(ISO_INSTANT)), F.try_to_timestamp(col))
