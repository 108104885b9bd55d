"""Test date and duration functions against Python's datetime, using a non-UTC session time zone."""

from datetime import UTC, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest

from careledger.functions import clock
from tests.builders import at
from tests.compare import assert_rows

BERLIN = ZoneInfo("Europe/Berlin")

pytestmark = pytest.mark.usefixtures("at_scale")


def make_intervals(spark, pairs):
    return spark.createDataFrame(
        pa.Table.from_pylist([{"start": start, "end": end} for start, end in pairs])
    )


def random_intervals(count=600):
    """Generate positive and negative intervals around DST transitions and the epoch, with fractional seconds."""
    rng = Random(1)
    anchors = [at("2025-03-28"), at("2024-10-25"), at("1969-12-29"), at("2025-07-04")]
    starts = [
        rng.choice(anchors) + timedelta(seconds=rng.uniform(0, 400_000))
        for _ in range(count)
    ]
    return [
        (start, start + timedelta(seconds=rng.uniform(-1, 1) * 10 ** rng.randrange(8)))
        for start in starts
    ]


def rounded_hours(duration):
    whole_seconds = int(duration.total_seconds())
    return float(
        (Decimal(whole_seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def reference_business_time(start, end):
    if end < start:
        return -reference_business_time(end, start)
    total, day = timedelta(), start.date() - timedelta(1)
    while day <= end.date() + timedelta(1):
        opens_at, closes_at = (
            datetime.combine(day, time(hour), BERLIN).astimezone(UTC)
            for hour in (9, 18)
        )
        if day.weekday() < 5:
            total += max(min(end, closes_at) - max(start, opens_at), timedelta())
        day += timedelta(1)
    return total


def test_durations_match_reference_implementation(spark):
    pairs = [*random_intervals(), (at("2025-05-05 10:00"), at("1970-01-01"))]
    durations = clock.calendar_hours("start", "end").alias("a"), clock.business_hours(
        "start", "end"
    ).alias("b")
    expected = [
        (
            start,
            rounded_hours(end - start),
            rounded_hours(reference_business_time(start, end)),
        )
        for start, end in pairs
    ]
    assert_rows(make_intervals(spark, pairs).select("start", *durations), expected)


def test_calendar_hours_rounds_half_away_from_zero(spark):
    start = at("2025-01-01")
    ties = [
        timedelta(seconds=sign * (36 * step + 18))
        for step in range(1500)
        for sign in (1, -1)
    ]
    hours = make_intervals(spark, [(start, start + tie) for tie in ties]).select(
        clock.calendar_hours("start", "end")
    )
    assert_rows(hours, [(rounded_hours(tie),) for tie in ties])


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        ("2025-01-10 17:00+01:00", "2025-01-13 10:00+01:00", 2.0),
        ("2025-03-28 17:00+01:00", "2025-03-31 10:00+02:00", 2.0),
        ("2025-01-11 10:00+01:00", "2025-01-12 16:00+01:00", 0.0),
        ("2025-01-13 19:00+01:00", "2025-01-13 08:00+01:00", -9.0),
    ],
)
def test_business_hours_excludes_nights_weekends_and_dst_shifts(
    spark, start, end, hours
):
    assert_rows(
        make_intervals(spark, [(at(start), at(end))]).select(
            clock.business_hours("start", "end")
        ),
        [(hours,)],
    )


def test_duration_is_null_when_either_timestamp_is_null(spark):
    intervals = make_intervals(
        spark, [(at("2025-01-13 10:00"), None), (None, at("2025-01-13 10:00"))]
    )
    durations = intervals.select(
        clock.calendar_hours("start", "end"), clock.business_hours("start", "end")
    )
    assert_rows(durations, [(None, None)] * 2)


def test_calendar_fields_ignore_session_time_zone(spark):
    pairs = random_intervals()
    day = clock.utc_date("start")
    fields = (
        day,
        clock.week_start(day),
        clock.month_start(day),
        clock.local_weekday("start"),
        clock.local_hour("start"),
    )

    def expected_fields(timestamp):
        day = timestamp.date()
        local_time = timestamp.astimezone(BERLIN)
        return (
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            local_time.isoweekday(),
            local_time.hour,
        )

    assert_rows(
        make_intervals(spark, pairs).select(*fields),
        [expected_fields(start) for start, _ in pairs],
    )
