"""Time columns that do not depend on the session time zone.

Days, hours and minutes are computed from the epoch, so a job gives the same
buckets whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Pattern of the timestamp text in HTTP records: the first 19 characters.
TEXT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_from_text(text, zone_offset: str = "+08:00") -> Column:
    """Event time from a log's timestamp text.

    Reads the first 19 characters as ``yyyy-MM-ddTHH:mm:ss`` wall-clock time
    at ``zone_offset`` and ignores any fraction or zone that follows. Text that
    does not parse gives null.
    """
    head = F.substring(_col(text), 1, 19)
    return F.try_to_timestamp(F.concat(head, F.lit(zone_offset)),
                              F.lit(TEXT_TIME_PATTERN + "XXX"))


def from_epoch_ms(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def from_epoch_seconds(s) -> Column:
    return F.timestamp_seconds(_col(s))


def floor_time(ts, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros`` since the epoch."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_hour(ts) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return floor_time(ts, MICROS_PER_MINUTE)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return local_day(ts, 0)


def local_day(ts, offset_hours: int) -> Column:
    """Calendar date of a timestamp at a fixed offset from UTC."""
    u = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(u / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_ms_day(ms) -> Column:
    """UTC date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def epoch_ms_hour(ms) -> Column:
    """Start of the UTC hour of an epoch-milliseconds value."""
    m = _col(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(3_600_000)))
