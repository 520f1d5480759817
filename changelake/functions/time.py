"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc(text: str) -> Column:
    """Timestamp literal for a UTC wall-clock time such as ``2024-04-01 00:00:00``."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.lit(moment)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)
