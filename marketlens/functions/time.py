"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; days and months are taken in UTC from the instant's epoch value, so
results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    epoch_days = F.floor(F.unix_micros(_as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(epoch_days)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_as_col(end)) - F.unix_micros(_as_col(start))) / F.lit(1_000_000.0)


def utc_instant(year: int, month: int, day: int, hour: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time."""
    micros = int(
        (_dt.datetime(year, month, day, hour, tzinfo=_dt.timezone.utc)
         - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1)
    )
    return F.timestamp_micros(F.lit(micros))
