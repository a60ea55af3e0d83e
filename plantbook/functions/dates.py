"""Warehouse calendar and wall-clock time helpers, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring, when

# First and last day of the warehouse calendar. Dates outside it are placeholders or typos.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2035, 12, 31)


def sql_literal(value: date) -> str:
    """Format a date or naive datetime as a SQL literal. Unlike `lit`, this applies no time zone conversion."""
    if not isinstance(value, datetime):
        return f"DATE '{value.isoformat()}'"
    if value.tzinfo is not None:
        raise ValueError(
            f"expected a local wall-clock time without a zone, got {value}"
        )
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def in_date_range(
    column: str, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> Column:
    """True for a date in the inclusive range, which defaults to the whole calendar."""
    return expr(
        f"{column} BETWEEN {sql_literal(first_day)} AND {sql_literal(last_day)}"
    )


def filter_by_date_range(
    df: DataFrame, column: str, first_day: date, last_day: date
) -> DataFrame:
    """Filter to the inclusive date range, with partition pruning for fact tables partitioned by `period`."""
    if "period" in df.columns:
        df = df.filter(f"period BETWEEN {first_day:%Y%m} AND {last_day:%Y%m}")
    return df.filter(in_date_range(column, first_day, last_day))


def calendar_date(column: str) -> Column:
    """Return the date, or null if it is outside the calendar."""
    return when(in_date_range(column), col(column))


def date_key(column: str) -> Column:
    """Return the integer yyyyMMdd date key, or null if the date is outside the calendar."""
    return when(
        in_date_range(column),
        expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})"),
    )


def date_from_key_sql(key: str) -> str:
    """Build SQL to convert a `date_key` back to a date."""
    return f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"


def year_month(column: str) -> Column:
    """Format a date as yyyy-MM."""
    return expr(f"left(string({column}), 7)")


def format_wall_clock_time(timestamp: Column) -> Column:
    """Format a wall-clock time as yyyy-MM-dd HH:mm:ss. `date_format` would shift times that fall in a DST gap."""
    return substring(timestamp.cast("string"), 1, 19)


def seconds_between(start: str, end: str) -> Column:
    """Return whole wall-clock seconds from `start` to `end`. `timestamp_diff` would include DST shifts."""
    return expr(f"bigint({end} - {start})")


def working_days_between(start: str, end: str) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""

    def count_weekdays_through(day: str) -> str:
        return f"5 * (datediff({day}, DATE '0001-01-01') div 7) + least(weekday({day}) + 1, 5)"

    return expr(
        f"int(({count_weekdays_through(end)}) - ({count_weekdays_through(start)}))"
    )


def within_horizon(column: str, as_of: datetime, days: int) -> Column:
    """True for any timestamp at or before 00:00 on the date `days` days after `as_of`."""
    return expr(
        f"{column} <= {sql_literal(datetime.combine(as_of.date() + timedelta(days), time.min))}"
    )


def within_lookback(column: str, as_of: datetime, days: int) -> Column:
    """True for any timestamp at or after `as_of` minus `days` days, including future timestamps."""
    return expr(f"{column} >= {sql_literal(as_of - timedelta(days))}")


def last_closed_day(as_of: datetime) -> date:
    """Return the last complete day, which is the day before `as_of`."""
    return as_of.date() - timedelta(days=1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the one containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the end of the target month."""
    return min(
        month_start(day, months) + timedelta(day.day - 1),
        month_start(day, months + 1) - timedelta(1),
    )
