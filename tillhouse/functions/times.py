"""UTC date and time helpers, mostly SQL expression builders, that do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

GRAINS = ("day", "week", "month", "quarter", "year")
DAY = timedelta(days=1)

_EPOCH = date(1970, 1, 1)

# An ISO 8601 calendar date, time and zone, in extended or basic form. Minutes, seconds and a fraction are optional.
_ISO_TIMESTAMP_PATTERN = r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> str:
    """Format the value as a SQL timestamp literal in UTC."""
    return f"TIMESTAMP '{as_utc(value).isoformat()}'"


def date_literal(value: date | datetime) -> str:
    """Format the value's UTC date as a SQL date literal."""
    return f"DATE '{as_utc(value).date().isoformat()}'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: str, offset: timedelta) -> str:
    """Add a fixed offset to the timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)}L)"


def floor_timestamp(timestamp: str, interval: timedelta) -> str:
    """Round the timestamp down to a fixed interval, such as a UTC day or a minute."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(interval)}L))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from the timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def period_start(date_expr: str, grain: str) -> str:
    """Truncate a date to the start of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')"


def utc_period_start(timestamp: str, grain: str) -> str:
    """Truncate a timestamp to the first date of its UTC period."""
    return period_start(utc_date(timestamp), grain)


def explode_periods(date_expr: str, grains: Iterable[str]) -> str:
    """Build a generator expression that explodes a date into one ``grain, period_start`` row per grain."""
    periods = (
        f"named_struct('grain', '{grain}', 'period_start', {period_start(date_expr, grain)})"
        for grain in grains
    )
    return f"inline(array({', '.join(periods)}))"


def days_since(timestamp: str, today: date | datetime) -> str:
    """Count calendar days from the timestamp's UTC date to ``today``. Negative for future dates."""
    return f"datediff({date_literal(today)}, {utc_date(timestamp)})"


def micros_between(start: str, end: str) -> str:
    """Compute the signed difference between two timestamps in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Compute the signed difference between two timestamps in fractional seconds."""
    return f"({micros_between(start, end)} / 1e6)"


def in_lookback(timestamp: str, now: datetime, lookback: timedelta) -> str:
    """Check that the timestamp is in the lookback window ``(now - lookback, now]``."""
    return f"({timestamp} > {timestamp_literal(now - lookback)} AND {timestamp} <= {timestamp_literal(now)})"


def is_on_dates(timestamp: str, dates: Iterable[date | None]) -> str:
    """Check that the timestamp falls on one of the UTC dates, using ranges for predicate pushdown. None matches null."""
    dates = set(dates)
    epoch_days = {(day - _EPOCH).days for day in dates - {None}}
    starts = sorted(
        86400 * epoch_day for epoch_day in epoch_days if epoch_day - 1 not in epoch_days
    )
    ends = sorted(
        86400 * (epoch_day + 1)
        for epoch_day in epoch_days
        if epoch_day + 1 not in epoch_days
    )
    conditions = [
        f"{timestamp} >= timestamp_seconds({start}) AND {timestamp} < timestamp_seconds({end})"
        for start, end in zip(starts, ends)
    ]
    if None in dates:
        conditions.append(f"{timestamp} IS NULL")
    return f"({' OR '.join(conditions) or 'false'})"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, truncated to microseconds and defaulting to UTC. Invalid input yields null.

    A plain cast also accepts values such as ``2026`` and ``now``, so matching input is first normalised to the full
    extended format. Anything else becomes that format without digits, which fails the cast. The appended ``Z`` supplies
    the time zone when the input has none.
    """
    normalised = rf"regexp_replace(concat({text}, 'Z'), r'(?s)\A(?:{_ISO_TIMESTAMP_PATTERN}Z?|.*)\z', r'$1-$2-$3T$4:$5:$6.$7\0$8')"
    return f"try_cast(replace(replace({normalised}, '::', ':00:'), ':.', ':00.') AS timestamp_ltz)"
