"""Date and ``timestamp_ntz`` helpers. Nothing here depends on the session's time zone or locale."""

import calendar
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    isnull,
    lit,
    make_dt_interval,
    sequence,
    timestamp_add,
    timestamp_diff,
    transform,
    trunc,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1)

_PARTITIONED_YEARS = range(2000, 2100)


def midnight(day: date) -> datetime:
    """Return the datetime at the start of ``day``."""
    return datetime.combine(day, time.min)


def day_window_start(end_date: date, days: int) -> date:
    """Return the start date of a window of ``days`` days ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def add_months(day: date, months: int) -> date:
    """Shift a date by ``months`` months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_window_start(end_date: date, months: int) -> date:
    """Return the start date of a window of ``months`` months ending on ``end_date``, inclusive."""
    return add_months(end_date + timedelta(days=1), -months)


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``as_of``, oldest first."""
    open_month_start = (as_of + timedelta(days=1)).replace(day=1)
    return [
        add_months(open_month_start, -offset) - timedelta(days=1)
        for offset in reversed(range(count))
    ]


def wall_clock(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would shift a datetime by the machine's time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_start_of(timestamp_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(date_of(timestamp_col), "month")


def to_month_index(date_col: Column) -> Column:
    """Convert a date to months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def days_until(as_of: date, date_col: Column | str) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for dates after ``as_of``."""
    return datediff(lit(as_of), date_col).cast("long")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(
        transform(
            sequence(lit(0), lit((end_date - start_date).days)),
            lambda n: lit(start_date) + n,
        )
    )


def hour_interval(hours: int) -> Column:
    """Return a day-time interval of ``hours`` hours for timestamp arithmetic."""
    return make_dt_interval(hours=lit(hours))


def epoch_micros(timestamp_col: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return timestamp_diff("MICROSECOND", wall_clock(EPOCH), timestamp_col)


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, truncated to the second."""
    return timestamp_add("SECOND", unix_seconds(timestamp_col), wall_clock(EPOCH))


def quarter_partition_sql(date_expr: str) -> str:
    """Return a SQL expression for a date's quarter partition value, such as 20252.

    Null dates and dates outside 2000-2099 go to partition 0, so outliers cannot inflate the partition count.
    """
    in_range = f"year({date_expr}) BETWEEN {_PARTITIONED_YEARS[0]} AND {_PARTITIONED_YEARS[-1]}"
    return f"if({in_range}, year({date_expr}) * 10 + quarter({date_expr}), 0)"


def quarter_partitions_from(start_date: date) -> set[str]:
    """Return the :func:`quarter_partition_sql` partitions that can contain dates on or after ``start_date``."""
    quarters = product(_PARTITIONED_YEARS, (1, 2, 3, 4))
    start_month = (start_date.year, start_date.month)
    return {"0"} | {
        f"{year}{quarter}"
        for year, quarter in quarters
        if (year, 3 * quarter) >= start_month
    }


def in_quarter_partitions(date_col: str, quarters: Iterable[int]) -> Column:
    """Build a predicate for the given :func:`quarter_partition_sql` partitions, using ranges to allow file skipping."""

    def in_range(start_date: date, months: int) -> Column:
        return (col(date_col) >= start_date) & (
            col(date_col) < add_months(start_date, months)
        )

    in_default_partition = isnull(date_col) | ~in_range(
        date(_PARTITIONED_YEARS[0], 1, 1), 12 * len(_PARTITIONED_YEARS)
    )
    year_quarters = (divmod(quarter, 10) for quarter in quarters)
    predicates = (
        in_range(date(year, 3 * quarter - 2, 1), 3) if year else in_default_partition
        for year, quarter in year_quarters
    )
    return reduce(or_, predicates, lit(False))
