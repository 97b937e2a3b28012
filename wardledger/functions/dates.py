"""Date parsing and arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.text import WHITESPACE, sql_string_literal

_SECONDS_PER_DAY = 86_400
_STRICT_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def strict_date(text: Column) -> Column:
    """Parse the entire trimmed string as a yyyy-M-d date; return null if invalid.

    A plain cast would also accept `2025`, `2025-11` and `2025-11-15 or so`.
    """
    trimmed_match = F.regexp_substr(
        F.btrim(text, F.lit(WHITESPACE)), F.lit(_STRICT_DATE_PATTERN)
    )
    return (
        F.when(text.rlike(_STRICT_DATE_PATTERN), text)
        .otherwise(trimmed_match)
        .try_cast("date")
    )


def strict_date_sql(text: str) -> str:
    """Return the SQL equivalent of `strict_date` for the SQL expression `text`."""
    pattern = sql_string_literal(_STRICT_DATE_PATTERN)
    trimmed_match = (
        f"regexp_substr(btrim({text}, {sql_string_literal(WHITESPACE)}), {pattern})"
    )
    return f"try_cast(if({text} RLIKE {pattern}, {text}, {trimmed_match}) AS date)"


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix or an entire yyyyMMdd string as a date; return null if invalid.

    Unlike `strict_date`, this accepts timestamps but not leading whitespace or one-digit months.
    """
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return (
        F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"), text.substr(1, 10))
        .when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date)
        .try_cast("date")
    )


def within_days(date_col: Column, start: date, days: int) -> Column:
    """Check whether `date_col` is between `start` and `days` days later, inclusive."""
    return date_col.between(
        date_literal(start), date_literal(start + timedelta(days=days))
    )


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether `date_col` is one of `dates`."""
    return date_col.isin([date_literal(day) for day in dates])


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in days."""
    return F.datediff(end, start).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH-mm-ss in UTC."""
    second_of_day = F.pmod(F.unix_seconds(moment), F.lit(_SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.format_string(
        "%s-%02d-%02d-%02d", utc_date(moment).cast("string"), *time_parts
    )


def utc_today() -> date:
    """Return today's UTC date. Jobs resolve it once so runs spanning midnight stay consistent."""
    return datetime.now(UTC).date()
