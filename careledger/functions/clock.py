"""Date, timestamp and duration expressions.

All calculations use Unix epoch offsets, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import ColumnOrName, integer_divide

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
WORKING_DAYS = 5
FIRST_MONDAY_MICROS = 4 * MICROS_PER_DAY


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of the given UTC day."""
    return F.lit(datetime.combine(day, time.min, UTC))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def local_weekday(
    timestamp: ColumnOrName, time_zone: str = rules.DESK_TIME_ZONE
) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7) in the given time zone."""
    return F.weekday(utc_date(F.from_utc_timestamp(timestamp, time_zone))) + 1


def local_hour(
    timestamp: ColumnOrName, time_zone: str = rules.DESK_TIME_ZONE
) -> Column:
    """Return the hour of the day in the given time zone."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    return integer_divide(F.pmod(local_micros, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)


def calendar_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed hours between two timestamps, rounded to two decimals."""
    return _round_to_hours(micros_between(start, end))


def business_hours(
    start: ColumnOrName,
    end: ColumnOrName,
    time_zone: str = rules.DESK_TIME_ZONE,
    opening_hour: int = rules.DESK_OPENS_AT_HOUR,
    closing_hour: int = rules.DESK_CLOSES_AT_HOUR,
) -> Column:
    """Return the signed business hours between two timestamps, rounded to two decimals.

    Holidays count as working days. The result is the difference in cumulative business time at
    the two timestamps, so it takes constant time regardless of the interval's length.
    """
    workday_micros = (closing_hour - opening_hour) * MICROS_PER_HOUR

    def cumulative_business_micros(timestamp: ColumnOrName) -> Column:
        since_first_monday = (
            F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
            - FIRST_MONDAY_MICROS
        )
        week_offset = F.pmod(since_first_monday, F.lit(MICROS_PER_WEEK))
        since_opening = week_offset % MICROS_PER_DAY - opening_hour * MICROS_PER_HOUR
        current_day_micros = F.least(
            F.greatest(since_opening, F.lit(0)), F.lit(workday_micros)
        )
        current_week_micros = (
            integer_divide(week_offset, MICROS_PER_DAY) * workday_micros
            + current_day_micros
        )
        full_weeks = integer_divide(since_first_monday - week_offset, MICROS_PER_WEEK)
        workweek_micros = F.lit(WORKING_DAYS * workday_micros)
        return full_weeks * workweek_micros + F.least(
            current_week_micros, workweek_micros
        )

    return _round_to_hours(
        cumulative_business_micros(end) - cumulative_business_micros(start)
    )


def _round_to_hours(micros: Column) -> Column:
    """Round to hundredths of an hour, half away from zero. Uses integers because floats round ties inconsistently."""
    step_micros = MICROS_PER_HOUR // 100
    rounding_offset = F.when(micros < 0, -step_micros // 2).otherwise(step_micros // 2)
    return integer_divide(micros + rounding_offset, step_micros) / 100
