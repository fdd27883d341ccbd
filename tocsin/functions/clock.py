"""DST-safe time arithmetic that is independent of the session time zone.

Jobs represent time as whole hours since 1970. An *epoch* hour counts elapsed hours; a *wall* hour follows
the local wall clock, so it skips one value in spring and repeats one in autumn. Lags and gaps are then
integer differences, and time zone rules apply only in ``wall_to_epoch_hour`` and ``epoch_to_wall_hour``.
Spark's ``date_trunc`` and interval arithmetic would follow the DST transitions of the session time zone instead.
"""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    explode,
    floor,
    from_utc_timestamp,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

LOCAL_ZONE = "Europe/Kyiv"
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Earliest date for which alerts and reports are included.
FIRST_DAY = date(2022, 2, 24)


def hour_no(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to an epoch hour."""
    return floor(unix_seconds(timestamp) / 3600)


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the ``timestamp`` at the start of an epoch hour."""
    return timestamp_seconds(epoch_hour.cast("long") * 3600)


def timestamp_ntz_to_wall_hour(wall_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a wall hour."""
    return unix_date(wall_time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(
        wall_time
    )


def wall_hour_to_timestamp_ntz(wall_hour: Column) -> Column:
    """Return the ``timestamp_ntz`` at the start of a wall hour."""
    return lit("1970-01-01").cast("timestamp_ntz") + lit(timedelta(hours=1)) * wall_hour


def epoch_to_wall_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a wall hour in the local time zone."""
    return hour_no(from_utc_timestamp(epoch_hour_to_timestamp(epoch_hour), LOCAL_ZONE))


def wall_to_epoch_hour(wall_hour: Column) -> Column:
    """Convert a wall hour to an epoch hour.

    The ambiguous hour at the autumn DST transition maps to null; the nonexistent hour in spring maps to the next hour.
    """
    earliest = hour_no(to_utc_timestamp(epoch_hour_to_timestamp(wall_hour), LOCAL_ZONE))
    return when(epoch_to_wall_hour(earliest + 1) != wall_hour, earliest)


def hour_to_date(hour: Column) -> Column:
    """Return the local date of a wall hour, or the UTC date of an epoch hour."""
    return date_from_unix_date(floor(hour / HOURS_PER_DAY).cast("int"))


def slot_label(wall_hour: Column) -> Column:
    """Format a wall hour as the time slot label used in published forecasts, such as '07:00'."""
    return concat(
        lpad(pmod(wall_hour, lit(HOURS_PER_DAY)).cast("string"), 2, "0"), lit(":00")
    )


def calendar_fields(epoch_hour: Column) -> dict[str, Column]:
    """Return the local ``hour``, ``day_of_week`` (0 is Monday) and ``is_weekend`` columns for an epoch hour."""
    wall_hour = epoch_to_wall_hour(epoch_hour)
    weekday = F.weekday(hour_to_date(wall_hour))
    return {
        "hour": pmod(wall_hour, lit(HOURS_PER_DAY)).cast("int"),
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
    }


def explode_hours(
    df: DataFrame, col_name: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per hour from ``first`` to ``last`` inclusive, dropping rows with an empty range.

    Explodes by week and then by hour, so that an outlier timestamp in the year 9999 never creates one huge array.
    """
    weeks = when(first <= last, sequence(first, last, lit(HOURS_PER_WEEK)))
    week_start = col("unfolded_week")
    hours = sequence(week_start, least(week_start + HOURS_PER_WEEK - 1, last))
    return (
        df.withColumn("unfolded_week", explode(weeks))
        .withColumn(col_name, explode(hours))
        .drop("unfolded_week")
    )


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Convert a datetime to an epoch hour, treating naive values as local time."""
    return int(dt.replace(tzinfo=dt.tzinfo or ZoneInfo(LOCAL_ZONE)).timestamp() // 3600)


def utc_datetime(epoch_hour: int) -> datetime:
    """Return the start of an epoch hour as a UTC datetime."""
    return datetime.fromtimestamp(epoch_hour * 3600, UTC)


def wall_datetime(epoch_hour: int) -> datetime:
    """Return the start of an epoch hour as a naive datetime in local time."""
    return datetime.fromtimestamp(epoch_hour * 3600, ZoneInfo(LOCAL_ZONE)).replace(
        tzinfo=None
    )
