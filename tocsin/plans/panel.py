"""Build and profile the feature panel: alarms, weather, chat and reports joined into one row per region and hour.

The *core* panel has all features that need no fitted text model and is used for experiments. The *full* panel adds chat
terms and report topics and is used by the production model. In both, ``alarm`` is the target.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tocsin.functions import clock
from tocsin.operators.statistics import (
    array_moments,
    bin_index,
    density_grid,
    exact_quantiles,
)
from tocsin.plans import alarm_grid, alerts, chat, topic_windows, weather
from tocsin.sources import store

PANEL_KEY = ["region_id", "utc_hour"]
CALENDAR_FEATURES = ["hour", "day_of_week", "is_weekend"]
CORE_COLUMNS = (
    alarm_grid.LAG_FEATURES
    + CALENDAR_FEATURES
    + weather.WEATHER_FEATURES
    + chat.CHAT_FEATURES
)
FULL_COLUMNS = [*CORE_COLUMNS, "term_counts", *topic_windows.REPORT_FEATURES]
# The core columns, with the two lag arrays expanded to one name per element.
CORE_FEATURE_NAMES = alarm_grid.STATUS_LAGS + alarm_grid.COUNT_LAGS + CORE_COLUMNS[2:]
PLOTTED_FEATURES = ["temp", "humidity", "windspeed", "messages_count"]
SEED = 42


class PanelSources(NamedTuple):
    """The prepared inputs of a panel, loaded from either the raw tables or the stores."""

    regions: DataFrame
    links: DataFrame
    alarmed: DataFrame | None
    hours: range
    weather: DataFrame
    chat_totals: DataFrame
    daily_reports: DataFrame | None = None


def core_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    with_alarms: bool = True,
) -> PanelSources:
    """Prepare the core panel's sources from the raw tables concurrently.

    Callers that supply their own alarms can pass ``with_alarms=False`` to skip reading the alert tables.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    with ThreadPoolExecutor() as pool:
        thread_target = inheritable_thread_target(spark)
        weather_future = pool.submit(
            thread_target(weather.build_region_weather), spark, data_dir, store_dir
        )
        messages_future = pool.submit(
            thread_target(chat.chat_message_clean), spark, data_dir
        )
        regions = spark.read.parquet(f"{data_dir}/regions.parquet")
        links = alarm_grid.get_valid_links(
            spark.read.parquet(f"{data_dir}/region_links.parquet"), regions
        )
        alarm_hours, hours = None, range(0)
        if with_alarms:
            alarm_hours, hours = alarm_grid.alarms_to_epoch_hours(
                alerts.compute_alarm_wall_hours(spark, data_dir)
            )
    chat_totals = (
        messages_future.result()
        .groupBy(clock.hour_no(col("posted_at")).alias("hour_no"))
        .agg(
            F.count("*").alias("own_messages"), F.sum("has_threat").alias("own_threats")
        )
    )
    return PanelSources(
        regions, links, alarm_hours, hours, weather_future.result(), chat_totals
    )


def build_shared_features(sources: PanelSources) -> DataFrame:
    """Build the chat and report features shared by all regions, with one row per ``hour_no``."""
    first = sources.hours.start
    last = sources.hours.stop - 1
    hourly_df = chat.hourly_features(sources.chat_totals, through=last).filter(
        col("hour_no").between(first, last)
    )
    if sources.daily_reports is not None:
        local_date = clock.hour_to_date(clock.epoch_to_wall_hour(col("hour_no")))
        hourly_df = hourly_df.withColumn("report_date", local_date).join(
            sources.daily_reports, "report_date", "left"
        )
    return hourly_df


def add_cell_features(cells: DataFrame, sources: PanelSources) -> DataFrame:
    """Add the lag, calendar and shared features (see ``build_shared_features``) to narrow grid cells."""
    hourly_df = build_shared_features(sources)
    if len(sources.hours) <= alarm_grid.MAX_BROADCAST_HOURS:
        hourly_df = broadcast(hourly_df)
    return alarm_grid.with_lags(cells, sources.alarmed, sources.hours).join(
        hourly_df, "hour_no", "left"
    )


def build_panel_cells(sources: PanelSources) -> DataFrame:
    """Return every cell of the alarm grid, left-joined with the features from the other sources."""
    # Gap filling and shared cities make the weather data larger than Spark estimates, so it must not be broadcast.
    # This is the only shuffle of the grid, and it happens before the wide columns are added.
    cells = alarm_grid.build_grid_cells(
        sources.regions, sources.alarmed, sources.hours, sources.links
    )
    return add_cell_features(
        cells.join(sources.weather.hint("merge"), ["region_id", "hour_no"], "left"),
        sources,
    )


def get_panel_columns(sources: PanelSources) -> list[str]:
    return CORE_COLUMNS if sources.daily_reports is None else FULL_COLUMNS


def build_complete_cells(sources: PanelSources, start: int | None = None) -> DataFrame:
    """Return the panel cells from hour ``start`` onward that have a day of history and no missing features.

    Incomplete weather rows are dropped before the shuffle, so a job shuffles only the columns it uses downstream.
    Alarms are joined to the weather at daily granularity, so the full grid is never expanded.
    """
    weather_df = sources.weather.dropna(subset=weather.WEATHER_FEATURES)
    if start is not None:
        weather_df = weather_df.filter(col("hour_no") >= start)
    cells = alarm_grid.build_grid_cells(
        sources.regions, sources.alarmed, sources.hours, sources.links, onto=weather_df
    )
    required_cols = [
        name
        for name in get_panel_columns(sources)
        if name not in alarm_grid.LAG_FEATURES + weather.WEATHER_FEATURES
    ]
    return (
        add_cell_features(cells, sources)
        .filter(col("has_history"))
        .dropna(subset=required_cols)
    )


def panel_rows(sources: PanelSources, start: int | None = None) -> DataFrame:
    """Build the panel by selecting the key, target and feature columns from ``build_complete_cells``."""
    utc_hour = clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour")
    return build_complete_cells(sources, start).select(
        "region_id", utc_hour, "alarm", *get_panel_columns(sources)
    )


def feature_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble the given columns into a single array of doubles, flattening any array columns."""
    array_cols = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    array_exprs = []
    for is_array, names in groupby(columns, array_cols.__contains__):
        if is_array:
            array_exprs += [col(name).cast("array<double>") for name in names]
        else:
            array_exprs.append(array(*[col(name).cast("double") for name in names]))
    return concat(*array_exprs)


def utc_week_start() -> Column:
    """Return the Monday of the UTC week containing ``utc_hour``."""
    return trunc(clock.hour_to_date(clock.hour_no(col("utc_hour"))), "week")


class CompactPanel(NamedTuple):
    """A panel normalised into a narrow ``cells`` table and an ``hours`` table of features shared by all regions.

    Four fifths of a row's values are identical across regions or derived from a single bitmask. Reconstructing them on
    read is far cheaper than sorting, writing and decoding them for every row.
    """

    cells: DataFrame
    hours: DataFrame
    columns: Sequence[str]

    def rows(self) -> DataFrame:
        """Reconstruct the ``panel_rows`` with their ``period``, preserving the partitioning of ``cells``."""
        panel = self.cells.join(self.hours, "hour_no").withColumn(
            "alarm_status_lags", alarm_grid.status_lags()
        )
        return panel.select(*PANEL_KEY, "alarm", *self.columns, "period")


def write_compact_panel(sources: PanelSources, folder: str) -> CompactPanel:
    """Write the cells to a new folder, partitioned by ``period``, and the hourly features to ``_hours`` inside it."""
    spark = sources.regions.sparkSession
    cell_cols = [
        "alarm",
        "hour_no",
        "recent",
        "neighbor_alarm_count",
        *weather.WEATHER_FEATURES,
    ]
    cells = build_complete_cells(sources).withColumn(
        "utc_hour", clock.epoch_hour_to_timestamp(col("hour_no"))
    )
    cells = cells.select(*PANEL_KEY, *cell_cols, utc_week_start().alias("period"))
    cells.write.partitionBy("period").parquet(folder)

    hourly_df = alarm_grid.build_hourly_features(sources.alarmed, sources.hours).join(
        build_shared_features(sources), "hour_no"
    )
    hourly_df.write.parquet(f"{folder}/_hours/rows")
    hourly_df = spark.read.schema(hourly_df.schema).parquet(f"{folder}/_hours/rows")
    if len(sources.hours) <= alarm_grid.MAX_BROADCAST_HOURS:
        hourly_df = broadcast(hourly_df)
    return CompactPanel(
        spark.read.schema(cells.schema).parquet(folder),
        hourly_df,
        get_panel_columns(sources),
    )


def core_panel_by_week(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Materialise the core panel for repeated reads, as a ``CompactPanel`` partitioned by ``period``."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    sources = core_sources(spark, data_dir, store_dir)
    with store.new_version(spark, f"{store_dir}/core_panel") as folder:
        return write_compact_panel(sources, folder).rows()


def panel_core(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the panel of features that need no fitted text model, and write all its columns partitioned by week."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    panel = panel_rows(core_sources(spark, data_dir, store_dir)).withColumn(
        "period", utc_week_start()
    )
    with store.new_version(spark, f"{store_dir}/core_panel") as folder:
        panel.write.partitionBy("period").parquet(folder)
    return spark.read.schema(panel.schema).parquet(folder).drop("period")


def filter_hour_range(panel: DataFrame, first: int, last: int) -> DataFrame:
    """Filter to epoch hours ``first`` through ``last``, pruning partitions if the panel is partitioned by week."""
    start = clock.utc_datetime(first)
    end = clock.utc_datetime(last)
    if "period" in panel.columns:
        panel = panel.filter(
            col("period").between(
                start.date() - timedelta(days=start.weekday()), end.date()
            )
        )
    return panel.filter(col("utc_hour").between(start, end))


def feature_panel_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and write the full model panel from alerts, weather, chat and reports.

    Category codes, vocabulary and topics are fitted and saved only if they do not exist yet, so the panel's columns
    stay consistent with the stores and any saved model.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    raw_messages = spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")

    with ThreadPoolExecutor() as pool:
        thread_target = inheritable_thread_target(spark)
        report_future = pool.submit(
            thread_target(topic_windows.report_daily_features),
            spark,
            data_dir,
            store_dir,
        )
        sources = core_sources(spark, data_dir, store_dir)
        messages = chat.prepare_ordered_messages(raw_messages, lexicon)
        if not store.read_manifest(spark, f"{store_dir}/chat_vocabulary")["version"]:
            chat.save_vocabulary(messages, f"{store_dir}/chat_vocabulary")
        vocabulary = spark.read.parquet(
            store.get_current_folder(spark, f"{store_dir}/chat_vocabulary")
        )
        sources = sources._replace(
            chat_totals=chat.aggregate_hourly_totals(messages, vocabulary).checkpoint()
        )

    inputs = {
        "alarm": sources.alarmed,
        "weather": sources.weather,
        "chat": messages,
        "report": report_future.result(),
    }
    for name, df in inputs.items():
        if df.isEmpty():
            raise ValueError(
                f"The panel cannot be built: there are no usable {name} rows."
            )
    last_date = clock.wall_datetime(sources.hours[-1]).date()
    sources = sources._replace(
        daily_reports=topic_windows.fill_missing_days(
            inputs["report"], through=last_date
        )
    )

    actual_rows = build_panel_cells(sources).count()
    expected_rows = sources.regions.count() * len(sources.hours)
    if actual_rows != expected_rows:
        raise ValueError(
            f"The joined panel has {actual_rows} rows for {expected_rows} region hours; a key repeats."
        )
    with store.new_version(spark, f"{store_dir}/panel") as folder:
        panel_rows(sources).write.parquet(folder)
        panel = spark.read.parquet(folder)
        if panel.isEmpty():
            raise ValueError(
                "The panel cannot be built: no region hour has all features."
            )
    return panel


# Coverage and null audits


def panel_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and dropped grid hours per region, attributing each drop to the first reason that applies."""
    sources = core_sources(spark, data_dir)
    status = (
        when(~col("has_history"), "warmup_hours")
        .when(
            greatest(*[col(name).isNull() for name in weather.NUMERIC_COLUMNS]),
            "no_weather_hours",
        )
        .when(col("messages_count").isNull(), "no_chat_hours")
        .otherwise("panel_rows")
    )
    statuses = ["warmup_hours", "no_weather_hours", "no_chat_hours", "panel_rows"]
    counts = (
        build_panel_cells(sources)
        .select("region_id", status.alias("fate"))
        .groupBy("region_id")
        .agg(
            F.count("*").alias("grid_hours"),
            *[count_if(col("fate") == name).alias(name) for name in statuses],
        )
    )
    return (
        sources.regions.select("region_id").join(counts, "region_id", "left").fillna(0)
    )


def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each weather and chat feature across the grid. Cells with nulls are excluded from the panel."""
    features = weather.WEATHER_FEATURES + chat.CHAT_FEATURES
    return (
        build_panel_cells(core_sources(spark, data_dir))
        .agg(
            F.count("*").alias("region_hours"),
            *[count_if(col(name).isNull()).alias(name) for name in features],
        )
        .unpivot("region_hours", features, "feature", "null_count")
        .select("feature", "region_hours", "null_count")
    )


# Feature profiles by target class


def panel_target_correlations(
    spark: SparkSession, data_dir: str, highest: int = 10, lowest: int = 5
) -> DataFrame:
    """Find the features most positively and most negatively correlated with alarms."""
    panel = panel_rows(core_sources(spark, data_dir))
    pearson = try_divide("covariance", sqrt("variance") * sqrt("target_variance"))
    correlations = (
        array_moments(panel, feature_array(panel, CORE_COLUMNS), col("alarm"))
        .select(
            "position",
            F.round(when(col("least") < col("greatest"), pearson), 9).alias("r"),
        )
        .filter(col("r").isNotNull())
        .withColumn("feature", get(lit(CORE_FEATURE_NAMES), "position"))
    )

    is_top = col("side") == "top"
    sort_key = when(is_top, -col("r")).otherwise(col("r"))
    return (
        correlations.withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("side").orderBy(sort_key, "feature")),
        )
        .filter(col("place") <= when(is_top, highest).otherwise(lowest))
        .select("side", "place", "feature", "r")
    )


def panel_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and chat volume quartiles by class, per weekday and overall (``day_of_week`` = -1)."""
    return (
        panel_rows(core_sources(spark, data_dir))
        .select(
            "alarm",
            explode(array("day_of_week", lit(-1))).alias("day_of_week"),
            "temp",
            "messages_count",
        )
        .unpivot(
            ["alarm", "day_of_week"], ["temp", "messages_count"], "feature", "value"
        )
        .groupBy("feature", "alarm", "day_of_week")
        .agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.25, 0.5, 0.75], accuracy=1000).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
        .select(
            "feature",
            "alarm",
            "day_of_week",
            "row_count",
            "min_value",
            *[
                col("quartiles")[index].alias(name)
                for index, name in enumerate(["q25", "q50", "q75"])
            ],
            "max_value",
        )
    )


def panel_class_histograms(
    spark: SparkSession, data_dir: str, bins: int = 40, cut: float = 0.95
) -> DataFrame:
    """Compute histograms of weather and chat features by class, excluding values above the ``cut`` quantile.

    Values are scaled by 10 and rounded, so bin edges are not affected by floating-point error.
    """
    counts = (
        panel_rows(core_sources(spark, data_dir))
        .unpivot("alarm", PLOTTED_FEATURES, "feature", "value")
        .groupBy("feature", "alarm", "value")
        .count()
        .withColumn("value", F.round(col("value") * 10))
        .checkpoint()
    )
    cutoffs = (
        exact_quantiles(counts, ["feature"], {"limit": cut})
        .select("feature", "limit")
        .checkpoint()
    )
    trimmed_counts = counts.join(broadcast(cutoffs), "feature").filter(
        col("value") <= col("limit")
    )
    ranges = trimmed_counts.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return (
        trimmed_counts.join(broadcast(ranges), "feature")
        .groupBy(
            "feature",
            "alarm",
            bin_index(col("value"), col("low"), col("high"), bins).alias("bin"),
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share",
            col("row_count")
            / F.sum("row_count").over(Window.partitionBy("feature", "alarm")),
        )
    )


def panel_class_density(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute the joint distribution of temperature and humidity for each class on a common grid."""
    panel = panel_rows(core_sources(spark, data_dir))
    return density_grid(panel, ["temp", "humidity"], bins, by=["alarm"])


def panel_sample(
    spark: SparkSession, data_dir: str, count: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic uniform sample of panel rows for plotting.

    Selects the rows with the lowest key hashes, so partitioning and retries do not change the sample.
    """
    return (
        panel_rows(core_sources(spark, data_dir))
        .select(*PANEL_KEY, "alarm", *PLOTTED_FEATURES)
        .orderBy(xxhash64(lit(seed), *PANEL_KEY), *PANEL_KEY)
        .limit(count)
    )


JOBS = [
    panel_core,
    feature_panel_build,
    panel_coverage_audit,
    panel_null_profile,
    panel_target_correlations,
    panel_class_quartiles,
    panel_class_histograms,
    panel_class_density,
    panel_sample,
]
