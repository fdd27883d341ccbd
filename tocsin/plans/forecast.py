"""Recursive 24-hour forecasting: rollout, future covariates, backtesting and publishing."""

import logging
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    exp,
    explode,
    first,
    from_json,
    get,
    getbit,
    last,
    lead,
    lit,
    map_from_entries,
    raise_error,
    replace,
    reverse,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from tocsin.functions import clock
from tocsin.operators.statistics import OUTCOMES, evaluate_predictions
from tocsin.plans.alarm_grid import (
    LAG_FEATURES,
    LAG_HOURS,
    MAX_BROADCAST_HOURS,
    build_grid_cells,
    alarms_to_epoch_hours,
    get_valid_links,
    with_lags,
)
from tocsin.plans.alerts import compute_alarm_wall_hours
from tocsin.plans.chat import CHAT_FEATURES
from tocsin.plans.panel import (
    CALENDAR_FEATURES,
    CORE_COLUMNS,
    core_sources,
    feature_array,
    panel_rows,
)
from tocsin.plans.risk import DISPLAY_SUFFIX, SHORT_SUFFIX, SLOTS, risk_band
from tocsin.plans.training import STUDY_NUM_TREES, holdout_model
from tocsin.plans.weather import WEATHER_FEATURES
from tocsin.sources import store

log = logging.getLogger(__name__)

HORIZON_HOURS = 24
FUTURE_COVARIATES = WEATHER_FEATURES + CALENDAR_FEATURES
# Published probabilities are clipped to [epsilon, 1 - epsilon], then their log odds are divided by the temperature.
CALIBRATION_TEMPERATURE = 1.8
PROBABILITY_EPSILON = 1e-7
SNAPSHOT_SCHEMA = "last_prediction_time string, regions_forecast map<string, map<string, double>>, snapshot string"
# Scoring costs more per byte than Spark assumes, so rollout tasks are sized by row count.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 1_000_000
# With AQE enabled, checkpoints lose their partitioning information. The other settings cut needless planning overhead.
STEP_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# A scorer adds ``raw_probability`` and ``prediction`` to the rows of one step.
Scorer = Callable[[DataFrame], DataFrame]


# Rollout


def create_fixed_plan_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config plus ``STEP_SPARK_CONF``, leaving the caller's session unchanged."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | STEP_SPARK_CONF).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def forecast_recursively(
    start: DataFrame, links: DataFrame, score: Scorer, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Forecast ``step`` 0 to ``horizon`` from any number of origins at once, feeding predictions back as history.

    ``start`` has one row per ``origin`` (an epoch hour) and ``region_id``, with the ``LAG_FEATURES`` as of the
    origin; other columns are passed through to every step unchanged. Regions affect each other, so steps run
    sequentially, but each is parallelized over regions and origins. Each step is checkpointed to shared storage
    before the next begins, so losing an executor costs one step. Regions that are not being forecast from an origin
    are treated as having no alarm.

    The state, passthrough columns and each origin's links are co-partitioned once. A step shuffles only the
    neighbour and per-origin alarm counts, and writes only what changes: a region's lags as the bitmask ``history``
    (most recent in the lowest bit), and the countrywide lags as the JSON string ``country``. Of these lags, the
    result keeps only ``alarms_count_1h_ago``.
    """
    spark = start.sparkSession
    join_keys = ["region_id", "origin"]
    step_session = create_fixed_plan_session(spark)
    scratch_dir = store.create_scratch_dir(spark)

    def materialize(df: DataFrame, name: str) -> list[DataFrame]:
        """Write ``df`` to shared storage and read it back in the caller's session and the step session, in order."""
        df.write.parquet(f"{scratch_dir}/{name}")
        return [
            session.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")
            for session in (spark, step_session)
        ]

    caller_start, start = materialize(start, "start")
    num_rows, num_origins = caller_start.agg(
        count("*"), count_distinct("origin")
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(math.ceil(num_rows / MIN_TASK_ROWS), parallelism),
        math.ceil(num_rows / MAX_TASK_ROWS),
    )
    step_session.conf.set("spark.sql.shuffle.partitions", num_partitions)

    def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *join_keys).checkpoint()

    edges = repartition_and_checkpoint(
        materialize(caller_start.select(join_keys).join(links, "region_id"), "edges")[1]
    )
    has_passthrough = len(start.columns) > len(join_keys + LAG_FEATURES)
    passthrough = (
        repartition_and_checkpoint(start.drop(*LAG_FEATURES))
        if has_passthrough
        else None
    )

    history = col("history")
    prediction = col("prediction")
    region_lags = array(
        *[getbit(history, lit(index)) for index in range(LAG_HOURS)]
    ).cast("array<int>")
    country_lags = F.slice(
        array_prepend(from_json("country", "array<bigint>"), col("alarmed")),
        1,
        LAG_HOURS,
    )
    has_null_lag = (
        history.isNull()
        | col("country").contains("null")
        | col("neighbor_alarm_count").isNull()
    )
    validated_prediction = when(
        has_null_lag, raise_error("A forecast step has a null lag.")
    ).otherwise(prediction)
    checkpoint_cols = [
        *join_keys,
        "neighbor_alarm_count",
        ((2 * history + prediction.cast("int")) % 2**LAG_HOURS).alias("history"),
        "country",
        col("alarms_count_lags")[0].alias("alarms_count_1h_ago"),
        "raw_probability",
        validated_prediction.cast("int").alias("prediction"),
    ]

    def build_next_state(scored: DataFrame) -> DataFrame:
        neighbor_counts = (
            edges.join(
                scored.filter(prediction == 1).hint("shuffle_hash"),
                join_keys,
                "left_semi",
            )
            .groupBy(col("neighbor_id").alias("region_id"), "origin")
            .count()
        )
        # Checkpoints inherit size estimates. Group by the join key only, or each step squares the estimate.
        countrywide = (
            scored.groupBy("origin")
            .agg(F.sum(prediction).alias("alarmed"), first("country").alias("country"))
            .select(
                "origin",
                country_lags.alias("alarms_count_lags"),
                to_json(country_lags).alias("country"),
            )
        )
        region_history = scored.select(*join_keys, history)
        # A shuffle join sends each origin to a single task, which causes skew unless there are very many origins.
        return (
            (
                passthrough.join(region_history.hint("shuffle_hash"), join_keys)
                if has_passthrough
                else region_history
            )
            .join(neighbor_counts.hint("shuffle_hash"), join_keys, "left")
            .join(
                (
                    broadcast(countrywide)
                    if num_origins <= MAX_BROADCAST_HOURS
                    else countrywide
                ),
                "origin",
            )
            .withColumns(
                {
                    "alarm_status_lags": region_lags,
                    "neighbor_alarm_count": coalesce("count", lit(0)),
                }
            )
        )

    packed_history = aggregate(
        reverse("alarm_status_lags"), lit(0), lambda bits, alarm: 2 * bits + alarm
    )
    packed_cols = {"history": packed_history, "country": to_json("alarms_count_lags")}
    steps = []
    for step in range(horizon + 1):
        state = build_next_state(steps[-1]) if steps else start.withColumns(packed_cols)
        steps.append(
            repartition_and_checkpoint(
                score(state.withColumn("step", lit(step))).select(checkpoint_cols)
            )
        )
    step_outputs = [
        scored.drop(*packed_cols).withColumn("step", lit(step))
        for step, scored in enumerate(steps)
    ]
    result, _ = materialize(reduce(DataFrame.union, step_outputs), "steps")
    return (
        result.join(caller_start.drop(*LAG_FEATURES), join_keys)
        if has_passthrough
        else result
    )


def make_baseline_scorer(region_count: int) -> Scorer:
    """Return a rule-based baseline scorer that models alarm persistence, decay, daily seasonality and spread."""
    region_lags = col("alarm_status_lags")
    country_lags = col("alarms_count_lags")
    log_odds = (
        -1.5
        + 2 * region_lags[0]
        - 1.2 * region_lags[2]
        + 0.6 * region_lags[23]
        + 0.3 * col("neighbor_alarm_count")
    )
    log_odds = F.round(log_odds + country_lags[0] / region_count, 9)
    scores = {
        "raw_probability": 1 / (1 + exp(-log_odds)),
        "prediction": (log_odds > 0).cast("int"),
    }
    return lambda state: state.withColumns(scores)


def recursive_rollout(
    spark: SparkSession, data_dir: str, score: Scorer | None = None
) -> DataFrame:
    """Forecast 24 hours ahead from every local midnight and the last hour, using the baseline scorer by default."""
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    alarmed, hours = alarms_to_epoch_hours(compute_alarm_wall_hours(spark, data_dir))
    links = get_valid_links(
        spark.read.parquet(f"{data_dir}/region_links.parquet"), regions
    )

    origins = [
        hour
        for hour in hours
        if clock.wall_datetime(hour).hour == 0 or hour == hours[-1]
    ]
    initial_state = (
        with_lags(
            build_grid_cells(regions, alarmed, hours, links, only=origins),
            alarmed,
            hours,
        )
        .filter(col("has_history"))
        .select(col("hour_no").alias("origin"), "region_id", *LAG_FEATURES)
    )
    return forecast_recursively(
        initial_state, links, score or make_baseline_scorer(regions.count())
    ).select(
        clock.epoch_hour_to_timestamp(col("origin")).alias("origin"),
        "region_id",
        "step",
        clock.epoch_hour_to_timestamp(col("origin") + col("step")).alias("utc_hour"),
        "neighbor_alarm_count",
        "alarms_count_1h_ago",
        "raw_probability",
        "prediction",
    )


# Future covariates


def build_future_covariates(
    weather: DataFrame, first_origin: int, last_origin: int
) -> DataFrame:
    """Build weather forecast and calendar features per region and ``hour_no``, covering every origin's horizon.

    Missing weather is forward-filled, including past a region's last hour. Panel rows have complete weather values,
    so a forecast is never filled from before its origin, and all origins can share this table.
    """
    hour = col("hour_no")
    end = last_origin + HORIZON_HOURS
    region_window = Window.partitionBy("region_id").orderBy(hour)
    filled_cols = [
        last(name, ignorenulls=True).over(region_window).alias(name)
        for name in WEATHER_FEATURES
    ]
    return (
        weather.filter(hour.between(first_origin, end))
        .select(
            "region_id",
            hour,
            coalesce(lead(hour).over(region_window) - 1, lit(end)).alias("until"),
            *filled_cols,
        )
        .select(
            "region_id",
            explode(sequence(hour, "until")).alias("hour_no"),
            *WEATHER_FEATURES,
        )
        .withColumns(clock.calendar_fields(hour))
    )


def with_horizon_covariates(start: DataFrame, covariates: DataFrame) -> DataFrame:
    """Add the array ``ahead`` to each initial state row, holding the future covariates for each step."""
    horizon_window = (
        Window.partitionBy("region_id").orderBy("hour_no").rowsBetween(0, HORIZON_HOURS)
    )
    covariate_array = (
        collect_list(struct(*FUTURE_COVARIATES)).over(horizon_window).alias("ahead")
    )
    horizon_covariates = covariates.select(
        "region_id", col("hour_no").alias("origin"), covariate_array
    )
    return start.join(horizon_covariates.hint("merge"), ["region_id", "origin"])


def select_step_covariates(state: DataFrame) -> DataFrame:
    """Expand the weather and calendar covariates for each row's ``step`` from ``ahead`` into columns."""
    return state.withColumn("ahead", get("ahead", "step")).select("*", "ahead.*")


def build_initial_state(panel: DataFrame, weather: DataFrame, origin: int) -> DataFrame:
    """Build the initial state from the panel rows at ``origin``, for regions whose weather covers the horizon.

    The ``alarm`` label is dropped.
    """
    covered_regions = weather.filter(col("hour_no") == origin + HORIZON_HOURS).select(
        "region_id"
    )
    return (
        panel.filter(col("utc_hour") == clock.utc_datetime(origin))
        .join(covered_regions, "region_id", "left_semi")
        .withColumn("origin", lit(origin).cast("long"))
        .drop("utc_hour", "alarm", *FUTURE_COVARIATES)
    )


def forecast_horizon_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare weather, calendar and the latest chat features for the 25 hours starting at the panel's last hour."""
    sources = core_sources(spark, data_dir)
    origin = panel_rows(sources).agg(clock.hour_no(F.max("utc_hour"))).first()[0] or 0
    panel = (
        panel_rows(sources, origin)
        .select("region_id", "utc_hour", *CHAT_FEATURES)
        .checkpoint()
    )
    weather = sources.weather.filter(
        col("hour_no").between(origin, origin + HORIZON_HOURS)
    ).checkpoint()
    return (
        build_initial_state(panel, weather, origin)
        .join(build_future_covariates(weather, origin, origin), "region_id")
        .select(
            "region_id",
            (col("hour_no") - origin).cast("int").alias("step"),
            clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour"),
            *FUTURE_COVARIATES,
            *CHAT_FEATURES,
        )
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, trees: int = STUDY_NUM_TREES
) -> DataFrame:
    """Forecast from every hour of the holdout week and measure how performance degrades with each step."""
    sources = core_sources(spark, data_dir)
    model, holdout = holdout_model(
        store.checkpoint_to_parquet(panel_rows(sources)), trees
    )

    initial_state = holdout.withColumn("origin", clock.hour_no(col("utc_hour"))).drop(
        "utc_hour", "alarm", *FUTURE_COVARIATES
    )
    covariates = build_future_covariates(
        sources.weather, *initial_state.agg(F.min("origin"), F.max("origin")).first()
    )
    target_hour = col("origin") + col("step")
    features = array_to_vector(feature_array(holdout, CORE_COLUMNS))

    def score(state: DataFrame) -> DataFrame:
        scored = model.transform(
            select_step_covariates(state).withColumn("features", features)
        )
        return scored.withColumn("raw_probability", vector_to_array("probability")[1])

    predictions = (
        forecast_recursively(
            with_horizon_covariates(initial_state, covariates), sources.links, score
        )
        .withColumns({"hour_no": target_hour, "score": col("raw_probability")})
        .filter(col("hour_no") < sources.hours.stop)
        .join(
            sources.alarmed.withColumn("alarm", lit(1)),
            ["region_id", "hour_no"],
            "left",
        )
        .fillna({"alarm": 0})
    )
    return evaluate_predictions(predictions, ["step"]).select(
        "step", "cases", "positives", *OUTCOMES, "f1", "roc_auc"
    )


# Publishing


def format_forecast(forecast: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region`` name, the local ``slot`` label of ``utc_hour`` and the calibrated ``probability``.

    Temperature scaling corrects for an overconfident model: probabilities move towards 0.5 and keep their ranking.
    """
    raw = col("raw_probability")
    clipped = (
        when(raw < PROBABILITY_EPSILON, PROBABILITY_EPSILON)
        .when(raw > 1 - PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        .otherwise(raw)
    )
    return (
        forecast.join(regions.select("region_id", "region"), "region_id")
        .withColumn(
            "slot",
            clock.slot_label(clock.epoch_to_wall_hour(clock.hour_no(col("utc_hour")))),
        )
        .withColumn(
            "probability",
            1 / (1 + exp(-F.log(clipped / (1 - clipped)) / CALIBRATION_TEMPERATURE)),
        )
    )


def publish_snapshots(forecast: DataFrame, table: str) -> None:
    """Publish one snapshot per origin from the output of ``format_forecast``, overwriting any with the same name.

    A snapshot is a ``snapshot=<yyyyMMddHH00>`` partition of JSON Lines files. Each line is a complete document for
    one region, so no task has to hold all regions. Readers merge the lines' ``regions_forecast`` maps.
    """
    issued_at = clock.wall_hour_to_timestamp_ntz(
        clock.epoch_to_wall_hour(clock.hour_no(col("utc_hour")) - col("step"))
    ).cast("string")
    snapshot_name = translate(substring("last_prediction_time", 1, 16), "- :", "")
    snapshots = forecast.withColumn("last_prediction_time", issued_at).withColumn(
        "snapshot", snapshot_name
    )

    # The horizon is longer than a day, so slot labels repeat. Deduplicate by keeping each label's latest step.
    latest_first = sort_array(
        collect_list(struct("step", "slot", "probability")), asc=False
    )
    latest_steps = F.filter(
        "steps", lambda step, index: array_position("labels", step.slot) == index + 1
    )
    slots = map_from_entries(
        transform(
            reverse(latest_steps), lambda step: struct(step.slot, step.probability)
        )
    )
    documents = (
        snapshots.groupBy("snapshot", "last_prediction_time", "region")
        .agg(latest_first.alias("steps"))
        .withColumn("labels", col("steps.slot"))
        .select(
            "snapshot",
            "last_prediction_time",
            create_map("region", slots).alias("regions_forecast"),
        )
    )
    names = [
        row.snapshot
        for row in snapshots.filter(col("step") == 0)
        .select("snapshot")
        .distinct()
        .collect()
    ]
    with store.new_version(forecast.sparkSession, table, replaces=names) as version_dir:
        documents.hint("rebalance", "snapshot").write.partitionBy("snapshot").json(
            version_dir
        )


def read_published_slots(spark: SparkSession, table: str) -> DataFrame:
    """Read all published forecasts as one row per ``snapshot``, ``region`` and ``slot``."""
    return (
        store.read_current(spark, table, SNAPSHOT_SCHEMA, file_format="json")
        .select("snapshot", explode("regions_forecast").alias("region", "slots"))
        .select("snapshot", "region", explode("slots").alias("slot", "probability"))
    )


def forecast_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Calibrate the baseline forecasts, publish one JSON snapshot per origin and read them back."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")
    publish_snapshots(
        format_forecast(recursive_rollout(spark, data_dir), regions),
        f"{store_dir}/forecasts",
    )
    return read_published_slots(spark, f"{store_dir}/forecasts")


def read_current_forecast(
    regions: DataFrame, table: str, view_hour: datetime | None = None
) -> DataFrame:
    """Return the 24 slots and risk bands served at the wall-clock hour ``view_hour``.

    Reads only that hour's snapshot, falling back to the previous hour's, and raises ``FileNotFoundError`` if neither
    exists. If ``view_hour`` is None, returns all hours that can be served.
    """
    spark = regions.sparkSession
    snapshots = {
        datetime.strptime(name, "%Y%m%d%H%M"): name
        for name in store.read_manifest(spark, table)["partitions"]
    }
    served_by_hour = {
        hour + timedelta(hours=age): (name, age > 0)
        for age in (1, 0)
        for hour, name in snapshots.items()
    }
    if view_hour is not None:
        if view_hour not in served_by_hour:
            raise FileNotFoundError(
                "No forecast was published in this hour or the one before."
            )
        served_by_hour = {view_hour: served_by_hour[view_hour]}

    names = sorted({name for name, _ in served_by_hour.values()})
    documents = store.read_current(
        spark, table, SNAPSHOT_SCHEMA, names, file_format="json"
    )
    if latest := documents.filter(col("snapshot").isin(names[-1:])).first():
        log.info(
            "The latest forecast served was made at %s.", latest.last_prediction_time
        )

    # Small enough to broadcast: at most two rows per snapshot in the manifest.
    snapshot_lookup = [
        (str(hour), *snapshot) for hour, snapshot in served_by_hour.items()
    ]
    snapshot_lookup = spark.createDataFrame(
        snapshot_lookup, "view_hour string, snapshot string, is_fallback boolean"
    )
    slot = clock.slot_label(
        clock.timestamp_ntz_to_wall_hour(col("view_hour")) + col("slot_offset")
    )
    published_probability = col("slots")[col("slot")]
    probability = when(col("pinned"), 1.0).otherwise(published_probability)
    return (
        documents.select(
            "snapshot", explode("regions_forecast").alias("region", "slots")
        )
        .join(
            regions.filter(col("pinned")).select("region", "pinned").distinct(),
            "region",
            "left",
        )
        .join(broadcast(snapshot_lookup), "snapshot")
        .withColumn("view_hour", col("view_hour").cast("timestamp_ntz"))
        .withColumn("slot_offset", explode(sequence(lit(0), lit(SLOTS - 1))))
        .withColumn("slot", slot)
        .select(
            "view_hour",
            "region",
            "slot_offset",
            "snapshot",
            "is_fallback",
            "slot",
            replace("region", lit(SHORT_SUFFIX), lit(DISPLAY_SUFFIX)).alias(
                "display_name"
            ),
            published_probability.alias("published_probability"),
            probability.alias("probability"),
            risk_band(probability).alias("band"),
        )
    )


def forecast_current(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the forecast served at each hour, publishing the baseline forecast first if none is stored."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    if not store.read_manifest(spark, f"{store_dir}/forecasts")["version"]:
        forecast_publish(spark, data_dir, store_dir)
    return read_current_forecast(
        spark.read.parquet(f"{data_dir}/regions.parquet"), f"{store_dir}/forecasts"
    )


JOBS = [
    recursive_rollout,
    forecast_horizon_base,
    forecast_backtest,
    forecast_publish,
    forecast_current,
]
