"""Date and local time expressions. None of these depends on the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    unix_date,
    unix_seconds,
    when,
)

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MINUTES_PER_DAY = 24 * 60

_CLOCK_TIME_PATTERN = rf"^{ISO_DATE} ([01][0-9]|2[0-3]):[0-5][0-9]\z"


def days_ahead() -> Column:
    """Return the number of days from the search date to the departure date."""
    return datediff("departure_date", "run_date")


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(dates)))


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of the distinct dates in ascending order."""
    return expr(f"array({_date_literals(dates)})").cast("array<date>")


def on_dates(dates: Iterable[date], column: str = "run_date") -> Column:
    """Build an IN predicate on a date column that allows partition pruning and file skipping."""
    literals = _date_literals(dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, MINUTES_PER_DAY).cast("int"))


def time_slot(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / (60 * minutes))


def clock_minutes(text: Column) -> Column:
    """Parse airport local time (yyyy-MM-dd HH:mm) into minutes since 1970, or null if invalid."""
    day = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    hour = text.substr(12, 2).try_cast("int")
    minute = text.substr(15, 2).try_cast("int")
    return when(
        text.rlike(_CLOCK_TIME_PATTERN), day * MINUTES_PER_DAY + hour * 60 + minute
    )


def clock_text(minutes: Column) -> Column:
    """Format minutes since 1970 as yyyy-MM-dd HH:mm. The inverse of `clock_minutes`."""
    day = date_from_unix_date(floor(minutes / MINUTES_PER_DAY).cast("int")).cast(
        "string"
    )
    return format_string(
        "%s %02d:%02d", day, clock_hour(minutes), pmod(minutes, lit(60))
    )


def clock_hour(minutes: Column) -> Column:
    """Extract the hour of the day (0 to 23) from a `clock_minutes` value."""
    return floor(pmod(minutes, lit(MINUTES_PER_DAY)) / 60)
