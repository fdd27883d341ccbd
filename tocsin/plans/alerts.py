"""Air alerts: history export cleaning, polled feed validation, the alarm store, and alert profiling.

All timestamps are local wall-clock times, as provided by both sources.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    date_format,
    desc,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    minute,
    nullif,
    percentile,
    posexplode,
    row_number,
    sequence,
    struct,
    substr,
    substring,
    transform,
    trunc,
    weekday,
    when,
)

from tocsin.functions import clock
from tocsin.operators.statistics import exact_quantiles, histogram
from tocsin.sources import store
from tocsin.sources.increments import iter_pending_increments

log = logging.getLogger(__name__)

AREA_HIERARCHY_SCHEMA = """
    entry_no bigint, state_id string, state_name string,
    districts array<struct<
        area_id string, area_name string, communities array<struct<area_id string, area_name string>>
    >>
"""
EXPORT_SCHEMA = """
    alert_id bigint, merged_id bigint, original_alarms string, old_region_code int, region_city string,
    start_time timestamp_ntz, end_time timestamp_ntz
"""
FEED_SCHEMA = "record_id bigint, fetched_at timestamp_ntz, area_id string, start_date string, end_date string"
REJECTED_SCHEMA = f"{FEED_SCHEMA}, status string, period date"
ALARM_SCHEMA = (
    "region_id bigint, local_hour timestamp_ntz, region string, alarm int, period date"
)

# Standard CSV quoting, no whitespace trimming. Set charToEscapeQuoteEscaping so NUL is not treated as an escape.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Unquoted empty fields are always null. A nullValue that never occurs preserves quoted ones as empty strings.
CSV_READ_OPTIONS = CSV_DIALECT | {"multiLine": True, "nullValue": "\uffff"}

MAX_ALERT_MINUTES = 1440
MAX_BROADCAST_AREAS = 1_000_000

# States that the alert service lists but does not cover.
EXCLUDED_STATE_IDS = ("0", "9999")
# Maps towns that the service lists as separate states to their parent states.
TOWN_TO_STATE_ID = {"564": "12", "1293": "22"}
TOWN_PREFIX = "м. "
# Sentinel end date that the service uses for alerts that are still active.
OPEN_END_SENTINEL_DATE = "0001-01-01"
FEED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d+)?Z?\z"


# History export


def filter_valid_alerts(
    history: DataFrame, max_minutes: int = MAX_ALERT_MINUTES
) -> DataFrame:
    """Add ``duration_sec`` and keep alerts with both timestamps and a positive duration up to ``max_minutes``."""
    duration_sec = (
        (col("end_time") - col("start_time")).cast("decimal(18,6)").cast("double")
    )
    return history.withColumn("duration_sec", duration_sec).filter(
        (col("duration_sec") > 0) & (col("duration_sec") <= 60 * max_minutes)
    )


def clean_alert_export(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Validate and deduplicate a semicolon-separated alert export, add calendar fields, and write it as CSV."""
    store.ensure_checkpoint_dir(spark)
    raw_alerts = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(export_path, sep=";")
    )

    # Rows with the same alert_id are exact duplicates, so deduplicate without shuffling the large upstream columns.
    alerts = (
        filter_valid_alerts(raw_alerts)
        .groupBy("alert_id", "region_city", "start_time", "end_time", "duration_sec")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    duplicate_count = alerts.agg(F.sum(col("copies") - 1)).first()[0] or 0
    log.info("Alert history: %d exact duplicates dropped.", duplicate_count)

    alert_date = col("start_time").cast("date")
    cleaned = alerts.select(
        "alert_id",
        "region_city",
        "start_time",
        "end_time",
        (col("duration_sec") / 60).alias("duration_min"),
        F.hour("start_time").alias("start_hour"),
        minute("start_time").alias("start_minute"),
        lower(lit(clock.WEEKDAYS)[weekday(alert_date)]).alias("day_name"),
        alert_date.alias("alert_date"),
        date_format(alert_date, "yyyy-MM").alias("month_year"),
    )
    cleaned.write.options(**CSV_DIALECT).csv(output_path)
    return (
        spark.read.schema(cleaned.schema).options(**CSV_READ_OPTIONS).csv(output_path)
    )


def alert_history_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the alert history as a semicolon-separated export, then produce the cleaned alert CSV from it."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    history = spark.read.schema(EXPORT_SCHEMA).parquet(
        f"{data_dir}/alert_history.parquet"
    )
    history.write.options(**CSV_DIALECT).csv(f"{output_dir}/alert_export", sep=";")
    return clean_alert_export(
        spark, f"{output_dir}/alert_export", f"{output_dir}/clean_alerts"
    )


def alert_hour_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and newly started historical alerts per region and hour, and flag hours in which one started."""
    history = spark.read.parquet(f"{data_dir}/alert_history.parquet")
    alerts = (
        filter_valid_alerts(history)
        .filter(col("region_city").isNotNull())
        .select("alert_id", "region_city", "start_time", "end_time")
        .distinct()
    )
    first_hour = clock.timestamp_ntz_to_wall_hour(col("start_time"))
    last_hour = clock.timestamp_ntz_to_wall_hour(col("end_time"))
    return (
        alerts.select(
            "region_city",
            posexplode(sequence(first_hour, last_hour)).alias("age", "wall_hour"),
        )
        .groupBy(
            "region_city",
            clock.wall_hour_to_timestamp_ntz(col("wall_hour")).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("active_alerts"),
            count_if(col("age") == 0).alias("started_alerts"),
        )
        .withColumn("has_started", (col("started_alerts") > 0).cast("int"))
    )


# Area hierarchy


def build_area_lookup(tree: DataFrame, regions: DataFrame) -> DataFrame:
    """Map every state, district and community area id to its ``region_id`` and ``region``.

    An area listed under several states is assigned to the last one, unless ``TOWN_TO_STATE_ID`` overrides it.
    """
    # 'м. X' is the town 'X'; 'X область' is abbreviated to 'X обл.'.
    state_id = col("state_id")
    state_name = col("state_name")
    town_name = substr(state_name, lit(len(TOWN_PREFIX) + 1))
    abbreviated_name = concat(left(state_name, length(state_name) - 4), lit("."))
    region = when(state_name.startswith(TOWN_PREFIX), town_name).otherwise(
        abbreviated_name
    )

    community_ids = flatten(
        array_compact(
            transform("districts", lambda district: district.communities.area_id)
        )
    )
    area_ids = flatten(
        array_compact(array(array(state_id), "districts.area_id", community_ids))
    )
    overrides = array(
        *[
            when(state_id == parent_id, area_id)
            for area_id, parent_id in TOWN_TO_STATE_ID.items()
        ]
    )
    area_regions = (
        tree.filter(~state_id.isin(*EXCLUDED_STATE_IDS))
        .select(
            "entry_no",
            region.alias("region"),
            posexplode(array(area_ids, overrides)).alias("priority", "areas"),
        )
        .withColumn("area_id", explode("areas"))
        .filter(col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(max_by("region", struct("priority", "entry_no")).alias("region"))
    )
    return area_regions.join(regions, "region").select("area_id", "region_id", "region")


def region_tree_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the service's nested JSON hierarchy into a lookup from any area id to its region."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    spark.read.parquet(f"{data_dir}/region_tree.parquet").write.json(
        f"{output_dir}/region_tree"
    )
    tree = spark.read.schema(AREA_HIERARCHY_SCHEMA).json(f"{output_dir}/region_tree")
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    return build_area_lookup(tree, regions)


# Polled feed


def feed_minute(text: Column) -> Column:
    """A time like '2025-03-01T05:16:05.123Z' cut to the minute, or null. The feed's 'Z' does not mean UTC.

    Spark's cast accepts many near misses, so the shape is checked first.
    """
    return when(text.rlike(FEED_TIME_PATTERN), substring(text, 1, 16)).try_cast(
        "timestamp_ntz"
    )


def parse_feed(feed: DataFrame, tree: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each record's region, parsed timestamps, ``is_open`` and ``status`` ('accepted' or a rejection reason).

    The feed may be a streaming DataFrame.
    """
    # The feed may be skewed by area. If the lookup is too large to broadcast, Spark splits the skewed partition.
    area_lookup = build_area_lookup(tree, regions).checkpoint()
    if area_lookup.count() <= MAX_BROADCAST_AREAS:
        area_lookup = broadcast(area_lookup)

    start = col("start_time")
    end = col("end_time")
    raw_end = col("end_date")
    timestamps = struct(
        feed_minute(col("start_date")).alias("start_time"),
        feed_minute(raw_end).alias("end_time"),
    )
    is_open = (
        raw_end.isNull()
        | (raw_end == "")
        | (raw_end.startswith(OPEN_END_SENTINEL_DATE) & end.isNotNull())
    )
    status = (
        when(col("region_id").isNull(), "unknown_area")
        .when(start.isNull() | (start.cast("date") < clock.FIRST_DAY), "bad_start")
        .when(col("is_open"), "accepted")
        .when(end.isNull(), "bad_end")
        .when(end < start, "negative")
        .otherwise("accepted")
    )
    # The inline generator parses the timestamps once; plain columns would be re-parsed in every filter on them.
    return (
        feed.select("*", inline(array(timestamps)))
        .withColumns({"is_open": is_open, "end_time": when(~is_open, end)})
        .join(area_lookup, "area_id", "left")
        .withColumn("status", status)
    )


def alert_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate polled alert records and give a reason for each rejection."""
    store.ensure_checkpoint_dir(spark)
    feed = spark.read.parquet(f"{data_dir}/alert_feed.parquet")
    tree = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    return parse_feed(feed, tree, regions).select(
        "record_id",
        "fetched_at",
        "area_id",
        "region_id",
        "start_time",
        "end_time",
        "is_open",
        "status",
    )


def merge_intervals(intervals: DataFrame, count: str) -> DataFrame:
    """Merge each region's overlapping and adjacent intervals, summing the column named by ``count``.

    An interval with a null end is open-ended and merges with all later ones. A new period begins when an interval
    starts after all earlier ones have ended. To handle skew, each region is pre-aggregated by start time and merged
    per day in parallel, so the final pass sees only each day's disjoint periods, regardless of alert volume.
    """
    open_end_sentinel = lit("+10000-01-01 00:00:00").cast("timestamp_ntz")
    periods = (
        intervals.withColumn("day", col("start_time").cast("date"))
        .groupBy("region_id", "day", "start_time")
        .agg(
            F.max(coalesce("end_time", open_end_sentinel)).alias("end_time"),
            F.sum(count).alias(count),
        )
    )
    for partition_keys in (["region_id", "day"], ["region_id"]):
        window = Window.partitionBy(*partition_keys).orderBy("start_time")
        is_period_start = col("reach").isNull() | (col("start_time") > col("reach"))
        periods = (
            periods.withColumn(
                "reach",
                F.max("end_time").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn("period_no", F.sum(is_period_start.cast("int")).over(window))
            .groupBy(*partition_keys, "period_no")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum(count).alias(count),
            )
        )
    return periods.select(
        "region_id",
        "start_time",
        nullif("end_time", open_end_sentinel).alias("end_time"),
        count,
    )


def alert_intervals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each region's overlapping, adjacent and open alerts into alarm periods, using each alert's latest poll."""
    alerts = (
        alert_feed_parse(spark, data_dir)
        .filter(col("status") == "accepted")
        .groupBy("region_id", "area_id", "start_time")
        .agg(max_by("end_time", struct("fetched_at", "record_id")).alias("end_time"))
        .withColumn("alert_count", lit(1))
    )
    return merge_intervals(alerts, "alert_count")


# Alarm store


def explode_history_hours(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Explode historical alerts into one row per known region and ``wall_hour``, including the end hour."""
    hours = sequence(
        clock.timestamp_ntz_to_wall_hour(col("start_time")),
        clock.timestamp_ntz_to_wall_hour(col("end_time")),
    )
    return (
        filter_valid_alerts(history)
        .select("region_city", explode(hours).alias("wall_hour"))
        # Deduplicate to one row per region and hour before the join to limit skew.
        .distinct()
        .join(regions, col("region_city") == col("region"))
        .select("region_id", "region", "wall_hour")
    )


def explode_feed_hours(records: DataFrame) -> DataFrame:
    """Explode each accepted record into one row per ``wall_hour``. Open alerts extend to ``fetched_at``."""
    intervals = records.filter(col("status") == "accepted").select(
        "region_id",
        "region",
        "fetched_at",
        clock.timestamp_ntz_to_wall_hour(col("start_time")).alias("first_hour"),
        clock.timestamp_ntz_to_wall_hour(coalesce("end_time", "fetched_at")).alias(
            "last_hour"
        ),
    )
    # Explode by day and then by hour, so that an end time thousands of years ahead cannot create one huge array.
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    day_start = col("day_start")
    days = when(
        first_hour <= last_hour,
        sequence(first_hour, last_hour, lit(clock.HOURS_PER_DAY)),
    )
    hours = sequence(day_start, least(day_start + clock.HOURS_PER_DAY - 1, last_hour))
    return intervals.withColumn("day_start", explode(days)).select(
        "region_id", "region", explode(hours).alias("wall_hour"), "fetched_at"
    )


def compute_alarm_wall_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``region_id`` and ``wall_hour`` pairs that a fully loaded store would hold, without building one."""
    store.ensure_checkpoint_dir(spark)
    history = spark.read.parquet(f"{data_dir}/alert_history.parquet")
    feed = spark.read.parquet(f"{data_dir}/alert_feed.parquet")
    tree = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    history_hours = explode_history_hours(history, regions).select(
        "region_id", "wall_hour"
    )
    feed_hours = explode_feed_hours(parse_feed(feed, tree, regions)).select(
        "region_id", "wall_hour"
    )
    return history_hours.unionByName(feed_hours).distinct()


def upsert_alarms(alarm_hours: DataFrame, table: str, notes: dict) -> None:
    """Insert alarm hours missing from the store. Reads only affected weekly partitions and never rewrites rows."""
    spark = alarm_hours.sparkSession
    new_rows = alarm_hours.select(
        "region_id",
        clock.wall_hour_to_timestamp_ntz(col("wall_hour")).alias("local_hour"),
        "region",
        lit(1).alias("alarm"),
        trunc(clock.hour_to_date(col("wall_hour")), "week").alias("period"),
    )
    if store.read_manifest(spark, table)["partitions"]:
        weeks = [row.period for row in new_rows.select("period").distinct().collect()]
        new_rows = new_rows.join(
            store.read_current(spark, table, ALARM_SCHEMA, weeks),
            ["region_id", "local_hour"],
            "left_anti",
        )
    store.append(new_rows.distinct(), table, ALARM_SCHEMA, notes)


def quarantine_rejected_records(records: DataFrame, table: str) -> None:
    """Idempotently append the distinct rejected records, with their rejection reasons, to the quarantine table."""
    spark = records.sparkSession
    week = trunc(col("fetched_at").cast("date"), "week")
    rejected = records.filter(col("status") != "accepted").select(
        "record_id",
        "fetched_at",
        "area_id",
        "start_date",
        "end_date",
        "status",
        week.alias("period"),
    )
    if store.read_manifest(spark, table)["partitions"]:
        weeks = [row.period for row in rejected.select("period").distinct().collect()]
        rejected = rejected.subtract(
            store.read_current(spark, table, REJECTED_SCHEMA, weeks)
        )
    store.append(rejected.distinct(), table, REJECTED_SCHEMA)


def alarm_store_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Seed the alarm store from the history, then incrementally load unprocessed feed records.

    A backlog is loaded in several increments, so that an interruption loses only the current one.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    history = spark.read.parquet(f"{data_dir}/alert_history.parquet")
    tree = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    feed_path = f"{data_dir}/alert_feed.parquet"

    table = f"{store_dir}/alarms"
    if not store.read_manifest(spark, table)["notes"].get("seeded"):
        upsert_alarms(explode_history_hours(history, regions), table, {"seeded": True})
    for batch, progress in iter_pending_increments(
        spark, feed_path, "fetched_at", table, increments
    ):
        records = parse_feed(batch, tree, regions).checkpoint()
        # Commit the watermark last, so a failure between the writes only makes the next run repeat both.
        quarantine_rejected_records(records, f"{store_dir}/rejected_alerts")
        upsert_alarms(explode_feed_hours(records), table, progress)
    return store.read_current(spark, table, ALARM_SCHEMA).drop("period")


# Profiling. These jobs describe the history as is, so duplicate rows are counted.


def alert_top_regions(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank the top ``count`` regions by number of alerts, with each region's share of their combined total."""
    alerts = filter_valid_alerts(
        spark.read.parquet(f"{data_dir}/alert_history.parquet")
    )
    sort_order = [desc("alert_count"), asc("region_city")]
    return (
        alerts.filter(col("region_city").isNotNull())
        .groupBy("region_city")
        .agg(F.count("*").alias("alert_count"))
        .orderBy(*sort_order)
        .limit(count)
        .select(
            "region_city",
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "alert_count",
            (
                col("alert_count") / F.sum("alert_count").over(Window.partitionBy())
            ).alias("share"),
        )
    )


def alert_duration_histogram(
    spark: SparkSession, data_dir: str, max_minutes: int = 300, bins: int = 60
) -> DataFrame:
    """Compute a histogram of alert durations up to ``max_minutes`` (five hours by default)."""
    store.ensure_checkpoint_dir(spark)
    alerts = filter_valid_alerts(
        spark.read.parquet(f"{data_dir}/alert_history.parquet"), max_minutes
    )
    return histogram(alerts, col("duration_sec"), bins).select(
        "bin",
        (col("bin_start") / 60).alias("start_min"),
        (col("bin_end") / 60).alias("end_min"),
        col("row_count").alias("alert_count"),
    )


def alert_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per day, flag mass-attack spikes, and add a rolling average over the last 14 days with alerts."""
    alerts = filter_valid_alerts(
        spark.read.parquet(f"{data_dir}/alert_history.parquet")
    )
    daily = alerts.groupBy(col("start_time").cast("date").alias("alert_date")).agg(
        F.count("*").alias("alert_count")
    )

    # There is only one row per day, so unpartitioned windows are safe.
    window = Window.orderBy("alert_date").rowsBetween(-13, 0)
    return (
        daily.withColumn(
            "threshold", percentile("alert_count", 0.95).over(Window.partitionBy())
        )
        .withColumn("is_spike", col("alert_count") > col("threshold"))
        .withColumn(
            "rolling_avg_14",
            when(F.count("*").over(window) == 14, avg("alert_count").over(window)),
        )
    )


def alert_weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert starts in a weekday-by-hour pivot table."""
    alerts = filter_valid_alerts(
        spark.read.parquet(f"{data_dir}/alert_history.parquet")
    )
    counts = (
        alerts.select(
            weekday("start_time").alias("day_of_week"),
            F.hour("start_time").alias("hour"),
        )
        .groupBy("day_of_week")
        .pivot("hour", list(range(24)))
        .count()
        .toDF("day_of_week", *[f"h{hour:02d}" for hour in range(24)])
    )
    day_names = lit([name.lower() for name in clock.WEEKDAYS])
    weekdays = spark.range(1).select(
        posexplode(day_names).alias("day_of_week", "day_name")
    )
    return weekdays.join(counts, "day_of_week", "left").fillna(0)


def alert_duration_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compute exact duration quantiles for the regions with the most alerts, ranked by descending median."""
    store.ensure_checkpoint_dir(spark)
    alerts = filter_valid_alerts(
        spark.read.parquet(f"{data_dir}/alert_history.parquet")
    )
    top_regions = alert_top_regions(spark, data_dir, count).select("region_city")
    duration_counts = (
        alerts.join(broadcast(top_regions), "region_city", "left_semi")
        .groupBy("region_city", (col("duration_sec") / 60).alias("value"))
        .count()
    )
    quantiles = {"q125": 0.125, "q250": 0.25, "q500": 0.5, "q750": 0.75, "q875": 0.875}
    return exact_quantiles(duration_counts, ["region_city"], quantiles).select(
        "region_city",
        row_number()
        .over(Window.orderBy(F.round("q500", 6).desc(), "region_city"))
        .alias("place"),
        col("row_count").alias("alert_count"),
        *quantiles,
        col("max_value").alias("max_min"),
    )


JOBS = [
    alert_history_prepare,
    alert_hour_starts,
    region_tree_flatten,
    alert_feed_parse,
    alert_intervals_merge,
    alarm_store_update,
    alert_top_regions,
    alert_duration_histogram,
    alert_daily_trend,
    alert_weekday_hour_heatmap,
    alert_duration_by_region,
]
