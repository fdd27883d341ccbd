import pytest
from pyspark.sql.functions import array, col

from tests.support import evaluate_expression, settings, table, to_tuples, utc, wall
from tocsin.functions import clock


@pytest.fixture(params=["UTC", "Europe/Kyiv", "Australia/Lord_Howe"], autouse=True)
def session_zone(request, spark):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_wall_hours_convert_to_utc_across_dst_transitions(spark):
    expected = {
        "2024-10-27 02:59": wall("2024-10-26 23:00"),
        "2024-10-27 03:00": None,
        "2024-10-27 04:00": wall("2024-10-27 02:00"),
        "2025-03-30 02:00": wall("2025-03-30 00:00"),
        "2025-03-30 03:00": wall("2025-03-30 01:00"),
        "2025-03-30 04:00": wall("2025-03-30 01:00"),
    }

    def to_utc_hour(time):
        return clock.epoch_hour_to_timestamp(
            clock.wall_to_epoch_hour(clock.timestamp_ntz_to_wall_hour(time))
        )

    assert evaluate_expression(
        spark, to_utc_hour, list(map(wall, expected)), "timestamp_ntz"
    ) == list(expected.values())


def test_calendar_fields_use_local_time(spark):
    def extract_calendar_fields(timestamp):
        return array(*clock.calendar_fields(clock.hour_no(timestamp)).values())

    timestamps = [
        utc("2024-10-27 00:30"),
        utc("2024-10-27 01:30"),
        utc("2024-10-27 22:00"),
    ]
    assert evaluate_expression(
        spark, extract_calendar_fields, timestamps, "timestamp"
    ) == [[3, 6, 1], [3, 6, 1], [0, 0, 0]]


def test_wall_hours_round_trip_including_before_epoch(spark):
    times = [wall("1969-12-31 23:59:59.5"), wall("2025-03-30 03:30"), None]
    hours = evaluate_expression(
        spark,
        lambda time: clock.wall_hour_to_timestamp_ntz(
            clock.timestamp_ntz_to_wall_hour(time)
        ),
        times,
        "timestamp_ntz",
    )
    assert hours == [wall("1969-12-31 23:00"), wall("2025-03-30 03:00"), None]


def test_python_datetime_helpers_are_consistent():
    hour = clock.datetime_to_epoch_hour(utc("2025-03-30 01:59"))
    assert clock.utc_datetime(hour) == utc("2025-03-30 01:00")
    assert clock.wall_datetime(hour) == wall("2025-03-30 04:00")
    assert clock.datetime_to_epoch_hour(wall("2025-03-30 04:30")) == hour


def test_explode_hours_emits_one_row_per_hour(spark):
    spans = [
        (1, 5, 5),
        (2, -3, 164),
        (3, 0, 168),
        (4, 10, 700),
        (5, 9, 8),
        (6, None, 3),
        (7, 3, None),
    ]
    df = table(spark, spans, "span int, first bigint, last bigint")
    bounds = (col("first"), col("last"))
    expected = [
        (span, hour)
        for span, first, last in spans[:4]
        for hour in range(first, last + 1)
    ]
    assert (
        sorted(
            to_tuples(clock.explode_hours(df, "hour", *bounds).select("span", "hour"))
        )
        == expected
    )
