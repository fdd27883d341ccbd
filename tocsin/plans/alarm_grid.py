"""Alarms on a dense grid of regions and epoch hours, and the features derived from them.

A region has at most one row per hour here, regardless of its alert count. Tables with one row per hour are bounded
by the calendar (8,760 rows a year) rather than by data volume, so unpartitioned windows are safe. They are
broadcast unless an outlier date has extended the time range.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    explode,
    floor,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    reverse,
    sequence,
    struct,
    substring,
    weekday,
    when,
)

from tocsin.functions import clock
from tocsin.plans.alerts import ALARM_SCHEMA, compute_alarm_wall_hours
from tocsin.sources import store

LAG_HOURS = 24
LAGS = range(1, LAG_HOURS + 1)
STATUS_LAGS = [f"alarm_status_{lag}h_ago" for lag in LAGS]
COUNT_LAGS = [f"alarms_count_{lag}h_ago" for lag in LAGS]
LAG_FEATURES = ["alarm_status_lags", "alarms_count_lags", "neighbor_alarm_count"]

MAX_BROADCAST_LINKS = 2_000_000
MAX_BROADCAST_HOURS = 200_000
HOURS_PER_BLOCK = 64
HOPS_PER_PASS = 4


def alarms_to_epoch_hours(wall_hours: DataFrame) -> tuple[DataFrame, range]:
    """Return the distinct alarmed ``region_id`` and epoch ``hour_no`` pairs, and the range of hours they span.

    The ambiguous wall-clock hour at the end of DST is dropped; the nonexistent one at its start shifts forward.
    """
    alarmed = (
        wall_hours.select(
            "region_id", clock.wall_to_epoch_hour(col("wall_hour")).alias("hour_no")
        )
        .distinct()
        .checkpoint()
        .filter(col("hour_no").isNotNull())
    )
    min_hour, max_hour = alarmed.agg(F.min("hour_no"), F.max("hour_no")).first()
    return alarmed, range(0) if min_hour is None else range(min_hour, max_hour + 1)


def read_stored_alarms(
    spark: SparkSession, table: str, start: int, through: int
) -> tuple[DataFrame, range]:
    """Return ``alarms_to_epoch_hours`` of the stored alarms from ``start - LAG_HOURS`` to ``through``, inclusive."""
    min_hour = start - LAG_HOURS
    wall_hour = clock.timestamp_ntz_to_wall_hour(col("local_hour"))
    recent = store.read_range(
        spark,
        table,
        ALARM_SCHEMA,
        "local_hour",
        clock.wall_datetime(min_hour - 1),
        clock.wall_datetime(through),
    )
    recent = recent.filter(
        clock.wall_to_epoch_hour(wall_hour).between(min_hour, through)
    )
    alarmed, hours = alarms_to_epoch_hours(recent.withColumn("wall_hour", wall_hour))

    # The grid starts at the earliest stored alarm; hours before that are unknown, not alarm-free.
    older = store.read_range(
        spark, table, ALARM_SCHEMA, "local_hour", end=clock.wall_datetime(min_hour)
    )
    if older.filter(clock.wall_to_epoch_hour(wall_hour) < min_hour).isEmpty():
        min_hour = hours.start if hours else through + 1
    return alarmed, range(min_hour, through + 1)


def get_last_stored_hour(spark: SparkSession, table: str) -> int | None:
    """Return the latest epoch hour in the alarm store, scanning weekly partitions newest first, or None if empty."""
    epoch_hour = clock.wall_to_epoch_hour(
        clock.timestamp_ntz_to_wall_hour(col("local_hour"))
    )
    for week in sorted(store.read_manifest(spark, table)["partitions"], reverse=True):
        max_hour = (
            store.read_current(spark, table, ALARM_SCHEMA, [week])
            .agg(F.max(epoch_hour))
            .first()[0]
        )
        if max_hour is not None:
            return max_hour
    return None


def get_valid_links(
    links: DataFrame, regions: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_LINKS
) -> DataFrame:
    """Return the distinct links between known regions. Links are directed, and no reverse links are added.

    A small enough result is broadcast, so that high-degree regions do not cause shuffle skew when joined.
    Above the threshold the join shuffles, and Spark splits the skewed partitions.
    """
    valid_links = (
        links.join(regions.select("region_id"), "region_id", "left_semi")
        .join(
            regions.select(col("region_id").alias("neighbor_id")),
            "neighbor_id",
            "left_semi",
        )
        .select("region_id", "neighbor_id")
        .distinct()
        .checkpoint()
    )
    return (
        broadcast(valid_links)
        if valid_links.count() <= max_broadcast_rows
        else valid_links
    )


def count_alarmed_regions(alarmed: DataFrame, hours: range) -> DataFrame:
    """Count ``alarmed_regions`` per ``hour_no``, including hours with no alarms."""
    all_hours = alarmed.sparkSession.range(
        hours.start, hours.stop, numPartitions=1
    ).toDF("hour_no")
    return (
        alarmed.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour_no")
        .agg(count("region_id").alias("alarmed_regions"))
    )


def build_grid_cells(
    regions: DataFrame,
    alarmed: DataFrame,
    hours: range,
    links: DataFrame | None = None,
    only: Sequence[int] | None = None,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Build one narrow row per ``region_id`` and ``hour_no``, with an ``alarm`` flag and a ``recent`` bitmask.

    Bit k of ``recent`` is the alarm flag k hours earlier. Passing ``links`` adds ``neighbor_alarm_count``, the
    number of regions that link to this one and were alarmed an hour earlier.

    The grid is far larger than the alarm data, so it is never sorted or joined to the links. Alarms are packed
    into one bitmask per region and day, processed at that grain, and exploded to hours last: all hours by default,
    or those in ``only``. If ``onto`` is given, the bitmasks are instead joined to its ``region_id`` and ``hour_no``
    rows, preserving its other columns; cells without a matching row are omitted.
    """
    hour = col("hour_no")
    day = col("day")
    join_keys = ["region_id", "day"]
    hours_before_day_end = ((day + 1) * LAG_HOURS - 1 - hour).cast("int")

    # Each day's bitmask also covers the previous day, so it holds every lag for each of its hours.
    epoch_day = floor(hour / LAG_HOURS)
    daily_bitmasks = (
        alarmed.withColumn("day", explode(array(epoch_day, epoch_day + 1)))
        .groupBy(*join_keys)
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("long"), hours_before_day_end)
            ).alias("bits")
        )
    )
    # Set the partition count explicitly, because Spark would size partitions by the daily rows before the explode.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_days = sequence(
        lit(hours.start // LAG_HOURS), lit(hours.stop // LAG_HOURS)
    ).cast("array<long>")
    region_days = (
        regions.select("region_id", explode(all_days).alias("day"))
        .repartition(num_partitions, *join_keys)
        .join(daily_bitmasks, join_keys, "left")
        .fillna({"bits": 0})
    )

    recent_bits = call_function("shiftright", col("bits"), hours_before_day_end)
    columns = [
        "region_id",
        hour,
        recent_bits.bitwiseAND(1).cast("int").alias("alarm"),
        recent_bits.alias("recent"),
    ]
    if links is not None:
        neighbor_counts = (
            daily_bitmasks.join(links, "region_id")
            .groupBy(col("neighbor_id").alias("region_id"), "day")
            .agg(
                array(*[F.sum(getbit("bits", lit(lag))) for lag in LAGS]).alias(
                    "nearby"
                )
            )
        )
        region_days = region_days.join(neighbor_counts, join_keys, "left")
        columns.append(
            coalesce(get("nearby", hours_before_day_end), lit(0)).alias(
                "neighbor_alarm_count"
            )
        )
    if onto is not None:
        target_rows = onto.filter(hour.between(hours.start, hours.stop - 1)).withColumn(
            "day", epoch_day
        )
        passthrough_columns = onto.drop("region_id", "hour_no").columns
        return target_rows.join(region_days.hint("shuffle_hash"), join_keys).select(
            *columns, *passthrough_columns
        )
    hours_of_day = (
        range(LAG_HOURS)
        if only is None
        else {epoch_hour % LAG_HOURS for epoch_hour in only}
    )
    return (
        region_days.withColumn(
            "hour_of_day", explode(lit(sorted(hours_of_day)).cast("array<int>"))
        )
        .withColumn("hour_no", day * LAG_HOURS + col("hour_of_day"))
        .filter(
            hour.between(hours.start, hours.stop - 1)
            if only is None
            else hour.isin(only)
        )
        .select(*columns)
    )


def build_hourly_features(alarmed: DataFrame, hours: range) -> DataFrame:
    """Build the country-wide ``alarms_count_lags`` and local calendar fields for each ``hour_no``."""
    lag_window = Window.orderBy("hour_no").rowsBetween(-LAG_HOURS, -1)
    return (
        count_alarmed_regions(alarmed, hours)
        .select(
            "hour_no",
            reverse(collect_list("alarmed_regions").over(lag_window)).alias(
                "alarms_count_lags"
            ),
        )
        .withColumns(clock.calendar_fields(col("hour_no")))
    )


def status_lags() -> Column:
    """Unpack the ``recent`` bitmask into an array of the region's alarm flags for the previous 24 hours."""
    return array(*[getbit("recent", lit(lag)).cast("int") for lag in LAGS])


def with_lags(cells: DataFrame, alarmed: DataFrame, hours: range) -> DataFrame:
    """Add the two wide lag arrays and local calendar fields to the ``build_grid_cells`` output.

    The hourly features are broadcast when small enough, to avoid a shuffle. Lags are incomplete in the grid's
    first 24 hours, where ``has_history`` is false.
    """
    hourly_features = build_hourly_features(alarmed, hours)
    if len(hours) <= MAX_BROADCAST_HOURS:
        hourly_features = broadcast(hourly_features)
    return (
        cells.join(hourly_features, "hour_no")
        .withColumn("alarm_status_lags", status_lags())
        .withColumn("has_history", col("hour_no") >= hours.start + LAG_HOURS)
    )


def alarm_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense grid of regions and UTC hours, with alarm flags and local calendar fields."""
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))
    calendar_columns = [
        field.alias(name)
        for name, field in clock.calendar_fields(col("hour_no")).items()
    ]
    utc_hour = clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour")
    return build_grid_cells(regions, alarmed, hours).select(
        "region_id", utc_hour, "alarm", *calendar_columns
    )


def alarm_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24 hours of regional and country-wide lags, and the alarmed neighbor count, per region and hour."""
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))
    links = get_valid_links(
        spark.read.parquet(f"{data_dir}/region_links.parquet"), regions
    )
    return (
        with_lags(build_grid_cells(regions, alarmed, hours, links), alarmed, hours)
        .filter(col("has_history"))
        .select(
            "region_id",
            clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour"),
            "alarm",
            *[
                get("alarm_status_lags", index).alias(name)
                for index, name in enumerate(STATUS_LAGS)
            ],
            *[
                get("alarms_count_lags", index).alias(name)
                for index, name in enumerate(COUNT_LAGS)
            ],
            "neighbor_alarm_count",
        )
    )


def hops_to_nearest(
    regions: DataFrame, links: DataFrame, alarmed: DataFrame, hours: range
) -> DataFrame:
    """Compute each region's hop distance from the nearest alarmed region per ``hour_no``, or null if unreachable.

    Runs one multi-source breadth-first search per hour. Each block of 64 hours shares a row, with one bit of
    ``reached`` per hour, so a hop joins the links with a small fraction of the grid (Then et al., "The More the
    Merrier", 2014). Iterates until the frontier is empty.
    """
    offset = col("hour_no") - hours.start
    hour_bit = call_function(
        "shiftleft", lit(1).cast("long"), (offset % HOURS_PER_BLOCK).cast("int")
    )
    sources = alarmed.select(
        "region_id",
        floor(offset / HOURS_PER_BLOCK).alias("block"),
        hour_bit.alias("reached"),
    )
    blocks = sequence(lit(0), lit(len(hours) // HOURS_PER_BLOCK))
    state = (
        regions.select(
            "region_id", explode(blocks).alias("block"), lit(0).alias("reached")
        )
        .unionByName(sources)
        .groupBy("region_id", "block")
        .agg(bit_or("reached").alias("reached"))
        .checkpoint()
    )

    # Each pass runs several hops in one query plan; ``after_<n>`` is the visited bitmask after n hops. A self-loop
    # on every region carries its earlier columns forward, so that each hop reads the state only once.
    edges = (
        links.union(regions.select("region_id", "region_id")).distinct().checkpoint()
    )
    if edges.count() <= MAX_BROADCAST_LINKS:
        edges = broadcast(edges)
    hop_columns = [f"after_{hop}" for hop in range(HOPS_PER_PASS + 1)]
    is_self_loop = col("region_id") == col("neighbor_id")
    carry_forward_aggs = [
        bit_or(when(is_self_loop, col(name))).alias(name) for name in hop_columns
    ]
    frontiers = [
        col(hop_columns[hop]).bitwiseXOR(col(hop_columns[hop + 1]))
        for hop in range(HOPS_PER_PASS)
    ]

    level_dfs = [
        state.select(
            "region_id", "block", lit(0).alias("hops"), col("reached").alias("bits")
        )
    ]
    depth = 0
    while True:
        next_state = state.withColumnRenamed("reached", hop_columns[0])
        for hop in range(HOPS_PER_PASS):
            next_state = (
                next_state.join(edges, "region_id")
                .groupBy(col("neighbor_id").alias("region_id"), "block")
                .agg(
                    *carry_forward_aggs[: hop + 1],
                    bit_or(hop_columns[hop]).alias(hop_columns[hop + 1]),
                )
            )
        next_state = next_state.checkpoint()
        levels = next_state.select(
            "region_id", "block", posexplode(array(*frontiers)).alias("hops", "bits")
        )
        level_dfs.append(levels.withColumn("hops", col("hops") + depth + 1))
        depth += HOPS_PER_PASS
        state = next_state.select(
            "region_id", "block", col(hop_columns[-1]).alias("reached")
        )
        if next_state.filter(frontiers[-1] != 0).isEmpty():
            break
    level_dfs.append(
        state.select(
            "region_id",
            "block",
            lit(None).alias("hops"),
            bitwise_not("reached").alias("bits"),
        )
    )

    return (
        reduce(DataFrame.union, level_dfs)
        .filter(col("bits") != 0)
        .repartition(
            int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "region_id",
            "block",
        )
        .withColumn("bit", explode(sequence(lit(0), lit(HOURS_PER_BLOCK - 1))))
        .withColumn(
            "hour_no", hours.start + col("block") * HOURS_PER_BLOCK + col("bit")
        )
        .filter((getbit("bits", "bit") == 1) & (col("hour_no") < hours.stop))
        .select("region_id", "hour_no", "hops")
    )


def hops_to_nearest_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the nearest alarmed region for each region and hour."""
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))
    links = get_valid_links(
        spark.read.parquet(f"{data_dir}/region_links.parquet"), regions
    )
    hops = hops_to_nearest(regions, links, alarmed, hours)
    return hops.select(
        "region_id",
        clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour"),
        "hops",
    )


def alarm_cumulative_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of alarm hours across all regions."""
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))
    return count_alarmed_regions(alarmed, hours).select(
        clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour"),
        "alarmed_regions",
        F.sum("alarmed_regions")
        .over(Window.orderBy("hour_no"))
        .alias("cumulative_alarm_hours"),
    )


def alarm_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alarm rate overall, by hour of day, by weekday and hour, and by month.

    The region count is the same for every hour, so hourly totals are enough and the grid is not built.
    """
    region_count = spark.read.parquet(f"{data_dir}/regions.parquet").count()
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))

    wall_hour = clock.epoch_to_wall_hour(col("hour_no"))
    day = clock.hour_to_date(wall_hour)
    hour = substring(clock.slot_label(wall_hour), 1, 2)
    buckets = array(
        struct(lit("all").alias("grain"), lit("all").alias("bucket")),
        struct(lit("hour").alias("grain"), hour.alias("bucket")),
        struct(
            lit("weekday_hour").alias("grain"),
            concat_ws("-", weekday(day), hour).alias("bucket"),
        ),
        struct(
            lit("month").alias("grain"), date_format(day, "yyyy-MM").alias("bucket")
        ),
    )
    return (
        count_alarmed_regions(alarmed, hours)
        .select(inline(buckets), "alarmed_regions")
        .groupBy("grain", "bucket")
        .agg(
            (count("*") * region_count).alias("region_hours"),
            F.sum("alarmed_regions").alias("alarm_hours"),
        )
        .withColumn("alarm_pct", 100 * col("alarm_hours") / col("region_hours"))
    )


JOBS = [
    alarm_hour_grid,
    alarm_lag_features,
    hops_to_nearest_alarm,
    alarm_cumulative_hours,
    alarm_rate_profile,
]
