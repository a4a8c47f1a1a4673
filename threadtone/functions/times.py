"""UTC calendar arithmetic on epoch microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    left,
    length,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration; a day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``width`` since the epoch."""
    return timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return time_bucket_start(timestamp, HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def format_utc(
    timestamp: Column | str, separator: str = "T", zone: str = "+00:00"
) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, including six-digit fractional seconds when non-zero."""
    wall_clock = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    fraction = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    return concat(
        replace(wall_clock.cast("string"), lit(" "), lit(separator)),
        when(
            fraction > 0, concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
        ).otherwise(""),
        lit(zone),
    )


_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`` as a timestamp, defaulting to UTC; null if invalid.

    The offset is applied manually because Spark's cast rejects offsets beyond 18 hours.
    """
    sign = substring(text, -6, 1)
    offset_minutes = substring(text, -6, 3).cast("long") * 60 + concat(
        sign, substring(text, -2, 2)
    ).cast("long")

    def parse_as_utc(wall_clock: Column) -> Column:
        return concat(wall_clock, lit("Z")).try_cast("timestamp")

    local_time = parse_as_utc(left(text, length(text) - 6))
    return (
        when(~text.rlike(_ISO_TIMESTAMP_PATTERN), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(
            sign.isin("+", "-"),
            timestamp_micros(
                unix_micros(local_time) - offset_minutes * to_micros(MINUTE)
            ),
        )
        .otherwise(parse_as_utc(text))
    )
