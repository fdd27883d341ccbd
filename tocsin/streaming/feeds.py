"""Streaming jobs for the polled sources: alert records and weather pulls.

These jobs accept arbitrarily late records, so a watermark cannot bound their state. State is kept in their output
tables instead, and each table has a ``read_`` function that works whether or not its job is running. Spark may
replay a batch after a failure, so each job either merges idempotently or commits the batch ID with its rows.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from tocsin.functions import clock
from tocsin.models.boosting import BoostedModel
from tocsin.plans import alarm_grid, alerts, weather
from tocsin.plans.panel import (
    CORE_COLUMNS,
    PANEL_KEY,
    PanelSources,
    core_sources,
    feature_array,
    panel_rows,
    write_compact_panel,
)
from tocsin.plans.training import STUDY_NUM_TREES, holdout_model
from tocsin.sources import store
from tocsin.streaming import AVAILABLE_NOW_TRIGGER, FILES_PER_BATCH

ALARM_HOUR_SCHEMA = "region_id bigint, local_hour timestamp_ntz, region string, alarm int, first_seen timestamp_ntz, period date"
SESSION_SCHEMA = "region_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, record_count bigint, period date"
ALERT_STATE_COLUMNS = ["region_id", "end_time", "is_open", "fetched_at", "record_id"]
ALERT_STATE_SCHEMA = """
    area_id string, start_time timestamp_ntz, region_id bigint, end_time timestamp_ntz, is_open boolean,
    fetched_at timestamp_ntz, record_id bigint, period date
"""
REGION_WEATHER_SCHEMA = f"""
    region_id bigint, local_hour timestamp_ntz, pull_id bigint, fetched_at timestamp_ntz, {weather.NUMERIC_FIELDS},
    preciptype string, conditions string, hour_no int, period date
"""
SCORE_SCHEMA = """
    region_id bigint, utc_hour timestamp, alarm_status_1h_ago int, neighbor_alarm_count bigint, probability double,
    prediction int, period date
"""


def first_sightings(hours: DataFrame) -> DataFrame:
    return hours.groupBy("period", "region_id", "local_hour", "alarm").agg(
        max_by("region", "first_seen").alias("region"),
        F.min("first_seen").alias("first_seen"),
    )


def read_alarm_hours(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the region-hours with an alarm committed by ``stream_alarm_hours``."""
    table = f"{output_dir}/alarm_hours"
    return store.read_current(
        spark, table, ALARM_HOUR_SCHEMA, merge=first_sightings
    ).drop("period")


def stream_alarm_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the table of region-hours with an alarm, each with the time of the first poll that reported it."""
    store.ensure_checkpoint_dir(spark)
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(alerts.FEED_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    feed_df = reader.parquet(f"{data_dir}/{{alert_feed.parquet}}")
    tree_df = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions_df = spark.read.parquet(f"{data_dir}/regions.parquet")
    table = f"{output_dir}/alarm_hours"

    def upsert(records: DataFrame, batch_id: int) -> None:
        records.persist()
        alerts.quarantine_rejected_records(records, f"{output_dir}/rejected_alerts")
        alarm_hours_df = alerts.explode_feed_hours(records).select(
            "region_id",
            clock.wall_hour_to_timestamp_ntz(col("wall_hour")).alias("local_hour"),
            "region",
            lit(1).alias("alarm"),
            col("fetched_at").alias("first_seen"),
            trunc(clock.hour_to_date(col("wall_hour")), "week").alias("period"),
        )
        store.append(alarm_hours_df, table, ALARM_HOUR_SCHEMA, merge=first_sightings)
        records.unpersist()

    writer = (
        alerts.parse_feed(feed_df, tree_df, regions_df)
        .writeStream.foreachBatch(upsert)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return read_alarm_hours(spark, output_dir)


def upsert_alarm_periods(closed_alerts_df: DataFrame, table: str, notes: dict) -> None:
    """Upsert closed alerts into the alarm periods table, merging overlapping or adjacent intervals per region.

    Intervals are partitioned by end date. The manifest notes track each partition's minimum start time, which is used
    to prune partitions that cannot overlap or adjoin the alerts. Only the alerts' regions are merged in the remaining
    partitions, and only partitions with inserted or deleted intervals are rewritten.
    """
    spark = closed_alerts_df.sparkSession
    end_date = col("end_time").cast("date")
    manifest = store.read_manifest(spark, table)
    min_starts = manifest["notes"].get("earliest_starts", {})
    new_df = alerts.merge_intervals(closed_alerts_df, "record_count").checkpoint()

    # Collect one row per day to the driver, where timestamps are compared as strings.
    start_date = col("start_time").cast("date").cast("string")
    ranges = new_df.groupBy(start_date).agg(F.max("end_time").cast("string")).collect()
    scan_days = [
        day
        for day, start in min_starts.items()
        if any(low <= day and start <= high for low, high in ranges)
    ]
    existing_df = store.read_current(spark, table, SESSION_SCHEMA, scan_days).drop(
        "period"
    )
    existing_df = existing_df.join(
        new_df.select("region_id").distinct(), "region_id", "left_semi"
    )
    merged_df = (
        alerts.merge_intervals(
            existing_df.unionByName(new_df), "record_count"
        ).checkpoint()
        if scan_days
        else new_df
    )

    # Merging always increases record_count, so a superseded interval never equals its replacement.
    deleted_df = existing_df.join(merged_df, merged_df.columns, "left_anti")
    inserted_df = merged_df.join(existing_df, merged_df.columns, "left_anti")
    changes_df = (
        inserted_df.unionByName(deleted_df)
        .groupBy(end_date.cast("string"))
        .agg(F.min("start_time").cast("string"))
    )
    changed_days = {
        day: min(start, min_starts.get(day, start))
        for day, start in changes_df.collect()
    }

    retained_df = store.read_current(spark, table, SESSION_SCHEMA, changed_days).join(
        deleted_df, merged_df.columns, "left_anti"
    )
    notes = notes | {"earliest_starts": min_starts | changed_days}
    with store.new_version(
        spark, table, replaces=changed_days, notes=notes
    ) as version_dir:
        periods_df = retained_df.unionByName(inserted_df.withColumn("period", end_date))
        periods_df.hint("rebalance", "period").write.partitionBy("period").parquet(
            version_dir
        )


def read_alarm_periods(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alarm periods committed by ``stream_alert_sessions``. No merge on read is needed."""
    return store.read_current(
        spark, f"{output_dir}/alarm_periods", SESSION_SCHEMA
    ).drop("period")


def stream_alert_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Sessionize incoming closed alerts into alarm periods per region. A late alert may extend or merge periods."""
    store.ensure_checkpoint_dir(spark)
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(alerts.FEED_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    feed_df = reader.parquet(f"{data_dir}/{{alert_feed.parquet}}")
    tree_df = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions_df = spark.read.parquet(f"{data_dir}/regions.parquet")
    table = f"{output_dir}/alarm_periods"

    closed_alerts_df = (
        alerts.parse_feed(feed_df, tree_df, regions_df)
        .filter((col("status") == "accepted") & ~col("is_open"))
        .select("region_id", "start_time", "end_time", lit(1).alias("record_count"))
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.read_manifest(spark, table)["notes"].get("batch_id", -1):
            upsert_alarm_periods(batch_df, table, {"batch_id": batch_id})

    writer = closed_alerts_df.writeStream.foreachBatch(upsert).trigger(**trigger)
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return read_alarm_periods(spark, output_dir)


def latest_states(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("area_id", "start_time", "period")
        .agg(
            max_by(
                struct(*ALERT_STATE_COLUMNS), struct("fetched_at", "record_id")
            ).alias("latest")
        )
        .select("area_id", "start_time", "latest.*", "period")
    )


def read_alert_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest polled state of each alert committed by ``stream_open_alerts``."""
    table = f"{output_dir}/alert_states"
    return store.read_current(
        spark, table, ALERT_STATE_SCHEMA, merge=latest_states
    ).drop("period")


def read_open_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the currently open alerts, each with the time of the latest poll that reported it."""
    states_df = read_alert_states(spark, output_dir)
    return states_df.filter(col("is_open")).select(
        "region_id", "area_id", "start_time", "fetched_at"
    )


def read_region_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize stored alerts per region: current alarm status, earliest open alert start and latest end time."""
    is_open = col("is_open")
    return (
        read_alert_states(spark, output_dir)
        .groupBy("region_id")
        .agg(
            count_if(is_open).alias("open_alerts"),
            count_if(~is_open).alias("closed_alerts"),
            bool_or(is_open).alias("is_alarmed"),
            F.min(when(is_open, col("start_time"))).alias("open_since"),
            F.max("end_time").alias("last_end"),
        )
    )


def stream_open_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain each alert's latest polled state to track which regions have an active alarm and when it started."""
    store.ensure_checkpoint_dir(spark)
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(alerts.FEED_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    feed_df = reader.parquet(f"{data_dir}/{{alert_feed.parquet}}")
    tree_df = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    regions_df = spark.read.parquet(f"{data_dir}/regions.parquet")
    table = f"{output_dir}/alert_states"

    week = trunc(col("start_time").cast("date"), "week")
    accepted_df = (
        alerts.parse_feed(feed_df, tree_df, regions_df)
        .filter(col("status") == "accepted")
        .select("area_id", "start_time", *ALERT_STATE_COLUMNS, week.alias("period"))
    )

    writer = accepted_df.writeStream.foreachBatch(
        lambda df, _: store.append(df, table, ALERT_STATE_SCHEMA, merge=latest_states)
    )
    writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return read_region_states(spark, output_dir)


def newest_hours(hours: DataFrame) -> DataFrame:
    latest_pull = max_by(
        struct(*weather.MEASUREMENT_COLUMNS, *weather.PULL_ORDER),
        struct(*weather.PULL_ORDER),
    )
    return (
        hours.groupBy("region_id", "local_hour", "period")
        .agg(latest_pull.alias("newest"))
        .select("region_id", "local_hour", "newest.*", "period")
    )


def read_region_weather(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest weather per region and hour committed by ``stream_weather_upsert``."""
    table = f"{output_dir}/region_weather"
    return store.read_current(
        spark, table, REGION_WEATHER_SCHEMA, merge=newest_hours
    ).drop("hour_no", "period")


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert hourly weather per region. Rows carry pull metadata, so a late, stale pull never overwrites newer data."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(weather.PULL_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    pulls_df = reader.parquet(f"{data_dir}/{{weather_pulls.parquet}}")
    regions_df = spark.read.parquet(f"{data_dir}/regions.parquet")
    table = f"{output_dir}/region_weather"

    if regions_df.count() <= alerts.MAX_BROADCAST_AREAS:
        regions_df = broadcast(regions_df)
    columns = weather.MEASUREMENT_COLUMNS + weather.PULL_ORDER
    region_hours_df = (
        weather.flatten_pulls(pulls_df)
        .join(regions_df, "city")
        .select(
            "region_id",
            "local_hour",
            *columns,
            trunc(col("local_hour").cast("date"), "week").alias("period"),
        )
    )

    writer = region_hours_df.writeStream.foreachBatch(
        lambda df, _: store.append(df, table, REGION_WEATHER_SCHEMA, merge=newest_hours)
    )
    writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return read_region_weather(spark, output_dir)


def score_hours(
    sources: PanelSources, model: BoostedModel, output_dir: str, start: int
) -> None:
    """Score all panel rows from epoch hour ``start`` onward using the stored alarms, overwriting existing scores."""
    spark = sources.regions.sparkSession
    table = f"{output_dir}/scores"
    last_hour = alarm_grid.get_last_stored_hour(spark, f"{output_dir}/alarms")
    if last_hour is None or last_hour < start:
        return
    alarms_df, hours = alarm_grid.read_stored_alarms(
        spark, f"{output_dir}/alarms", start, last_hour
    )
    week_filter = col("week_no").between(
        start // clock.HOURS_PER_WEEK, last_hour // clock.HOURS_PER_WEEK
    )
    panel_df = panel_rows(
        sources._replace(
            alarmed=alarms_df, hours=hours, weather=sources.weather.filter(week_filter)
        ),
        start,
    )
    scores_df = (
        model.transform(
            panel_df.withColumn(
                "features", array_to_vector(feature_array(panel_df, CORE_COLUMNS))
            )
        )
        .select(
            *PANEL_KEY,
            col("alarm_status_lags")[0].alias("alarm_status_1h_ago"),
            "neighbor_alarm_count",
            vector_to_array("probability")[1].alias("probability"),
        )
        .withColumn("prediction", (col("probability") > 0.5).cast("int"))
        .withColumn("period", clock.hour_to_date(clock.hour_no(col("utc_hour"))))
    )

    start_time = clock.utc_datetime(start)
    days = [
        day
        for day in store.read_manifest(spark, table)["partitions"]
        if day >= start_time.date().isoformat()
    ]
    retained_df = store.read_current(spark, table, SCORE_SCHEMA, days).filter(
        col("utc_hour") < start_time
    )
    with store.new_version(
        spark, table, replaces=days, notes={"next_hour": last_hour + 1}
    ) as version_dir:
        retained_df.unionByName(scores_df).hint(
            "rebalance", "period"
        ).write.partitionBy("period").parquet(version_dir)


def stream_hour_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
    trees: int = STUDY_NUM_TREES,
) -> DataFrame:
    """Score each region's latest hours with a saved model as alert records arrive.

    The first run trains the model with the last week held out, and scoring starts from that week. The job maintains
    its own alarm table; weather, chat and links are read once per run. An alarm only affects later hours, so each
    batch scores the new hours and rescores those after its earliest alarm.
    """
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(alerts.FEED_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    feed_df = reader.parquet(f"{data_dir}/{{alert_feed.parquet}}")
    history_df = spark.read.parquet(f"{data_dir}/alert_history.parquet")
    tree_df = spark.read.parquet(f"{data_dir}/region_tree.parquet")
    needs_model = not store.read_manifest(spark, f"{output_dir}/model")["version"]
    sources = core_sources(spark, data_dir, output_dir, with_alarms=needs_model)
    sources = sources._replace(chat_totals=sources.chat_totals.checkpoint())

    if needs_model:
        panel = write_compact_panel(sources, f"{store.create_scratch_dir(spark)}/panel")
        fitted_model, holdout_df = holdout_model(panel.rows(), trees)
        notes = {
            "first_hour": holdout_df.agg(clock.hour_no(F.min("utc_hour"))).first()[0]
        }
        with store.new_version(spark, f"{output_dir}/model", notes=notes) as path:
            fitted_model.save(path)
    model = BoostedModel.load(store.get_current_folder(spark, f"{output_dir}/model"))
    first_hour = store.read_manifest(spark, f"{output_dir}/model")["notes"][
        "first_hour"
    ]

    # Hours before first_hour are never scored. Partition the rest by week so a batch reads only the weeks it scores.
    path = f"{store.create_scratch_dir(spark)}/weather"
    hour = col("hour_no")
    weather_df = sources.weather.filter(hour >= first_hour).withColumn(
        "week_no", floor(hour / clock.HOURS_PER_WEEK)
    )
    weather_df.hint("rebalance", "week_no").write.partitionBy("week_no").parquet(path)
    sources = sources._replace(
        weather=spark.read.schema(weather_df.schema).parquet(path)
    )

    if not store.read_manifest(spark, f"{output_dir}/alarms")["version"]:
        alerts.upsert_alarms(
            alerts.explode_history_hours(history_df, sources.regions),
            f"{output_dir}/alarms",
            {"seeded": True},
        )
    if not store.read_manifest(spark, f"{output_dir}/scores")["version"]:
        score_hours(sources, model, output_dir, first_hour)

    def upsert_and_score(batch_df: DataFrame, batch_id: int) -> None:
        min_alarm_hour = (
            batch_df.persist()
            .agg(F.min(clock.wall_to_epoch_hour(col("wall_hour"))))
            .first()[0]
        )
        alerts.upsert_alarms(batch_df, f"{output_dir}/alarms", {"batch_id": batch_id})
        batch_df.unpersist()
        if min_alarm_hour is not None:
            next_hour = store.read_manifest(spark, f"{output_dir}/scores")["notes"].get(
                "next_hour", first_hour
            )
            score_hours(
                sources,
                model,
                output_dir,
                max(first_hour, min(next_hour, min_alarm_hour)),
            )

    alarm_hours_df = alerts.explode_feed_hours(
        alerts.parse_feed(feed_df, tree_df, sources.regions)
    )
    writer = alarm_hours_df.writeStream.foreachBatch(upsert_and_score).trigger(
        **trigger
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return store.read_current(spark, f"{output_dir}/scores", SCORE_SCHEMA).drop(
        "period"
    )


JOBS = [
    stream_alarm_hours,
    stream_alert_sessions,
    stream_open_alerts,
    stream_weather_upsert,
    stream_hour_scoring,
]
READERS = {
    "alarm-hours": read_alarm_hours,
    "alarm-periods": read_alarm_periods,
    "open-alerts": read_open_alerts,
    "region-states": read_region_states,
    "region-weather": read_region_weather,
}
