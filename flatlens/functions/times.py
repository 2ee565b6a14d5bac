"""Time literals for columns of type TIMESTAMP_NTZ (wall-clock time, no zone)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; the session time zone plays no part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
