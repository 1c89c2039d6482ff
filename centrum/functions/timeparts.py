"""Calendar parts of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (null stays null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the whole UTC hour holding a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS))
                              * F.lit(_HOUR_MICROS))
