"""Time conversions.  The session time zone is UTC (see ``tidewater.session``)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction of a second and no zone.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Epoch milliseconds that a microsecond TIMESTAMP can hold without overflow.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant (millisecond precision).

    Values a TIMESTAMP cannot hold give NULL instead of failing the job.
    """
    c = _c(col)
    return F.when(c.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(c))


def epoch_seconds_to_ts(col: Column | str) -> Column:
    return F.timestamp_seconds(_c(col))


def ts_to_millis(col: Column | str) -> Column:
    """Instant to epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(_c(col))


def iso_local_to_ts(col: Column | str) -> Column:
    """ISO local date-time text read as UTC; NULL when it is not that form.

    Spark's timestamp cast also accepts a bare date or a zone suffix, so the
    text is matched against the strict form first.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_LOCAL_DATE_TIME), c.try_cast("timestamp"))


# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999
_DAY_MILLIS = 86_400_000


def wall_clock(millis: Column | str, zone: str) -> Column:
    """What clocks in ``zone`` show at epoch milliseconds (TIMESTAMP_NTZ), whatever the session's own zone.

    NULL where the year there lies outside 1 to 9999.
    """
    m = _c(millis)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(m.cast("decimal(20,0)") / 1000).cast("decimal(18,6)"))
    local = F.when(m.between(FIRST_MILLIS - _DAY_MILLIS, LAST_MILLIS + _DAY_MILLIS), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))
    return F.when(F.year(local).between(1, 9999), local)


def midnight_millis(date: Column | str, zone: str) -> Column:
    """Epoch milliseconds at which a date begins in ``zone``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(date).cast("timestamp_ntz"))
    seconds = F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)
    return F.unix_date(utc.cast("date")).cast("bigint") * _DAY_MILLIS + seconds.cast("bigint") * 1000


def window_bounds_ntz(window_col: Column | str) -> tuple[Column, Column]:
    """Start and end of a ``window`` struct as TIMESTAMP_NTZ wall-clock values in UTC."""
    w = _c(window_col)
    return w["start"].cast("timestamp_ntz"), w["end"].cast("timestamp_ntz")
