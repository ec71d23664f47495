"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailybars.functions import ColumnOrName, column

MINUTE = 60
HOUR = 3600
DAY = 86400
# The maximum offset from the Unix epoch, in seconds, that a timestamp can represent.
LAST_SECOND = (2**63 - 1) // 10**6

Bound = str | date | datetime | None

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast would also accept '2025'."""
    text = column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(column(epoch_seconds) / DAY).try_cast("int"))


def utc_time(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + seconds(1) * column(epoch_seconds)


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the `bucket_seconds`-wide bucket containing a TIMESTAMP_NTZ, counted from the epoch."""
    return F.floor(
        (column(timestamp) - F.expr(_EPOCH)).cast("decimal(20,6)") / bucket_seconds
    ).cast("bigint")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a date's year and month as a YYYYMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as a YYYY-MM string."""
    return F.substring_index(column(date_col).cast("string"), "-", 2)


def parse_bound(bound: str | date | datetime) -> datetime:
    """Parse an ISO date or timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    dt = datetime.fromisoformat(bound if isinstance(bound, str) else bound.isoformat())
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_within(epoch_seconds: ColumnOrName, start: Bound, end: Bound) -> Column:
    """Check whether epoch seconds fall in the range [start, end). Either bound may be None."""
    return _within(
        epoch_seconds,
        *(bound and F.lit(parse_bound(bound).timestamp()) for bound in (start, end)),
    )


def time_within(timestamp: ColumnOrName, start: Bound, end: Bound) -> Column:
    """Check whether a TIMESTAMP_NTZ falls in the range [start, end). Either bound may be None."""
    return _within(
        timestamp,
        *(bound and _to_timestamp_ntz(parse_bound(bound)) for bound in (start, end)),
    )


def _to_timestamp_ntz(dt: datetime) -> Column:
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _within(value: ColumnOrName, start: Column | None, end: Column | None) -> Column:
    value = column(value)
    in_range = value.isNotNull()
    if start is not None:
        in_range &= value >= start
    if end is not None:
        in_range &= value < end
    return in_range
