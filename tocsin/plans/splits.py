"""Prepare the panel for training: the holdout week, sample weights, random and time-based splits, and scaling.

Sample weights and scaling statistics are fitted on training rows only.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tocsin.functions import clock
from tocsin.operators.statistics import array_moments, with_row_number
from tocsin.plans.alarm_grid import COUNT_LAGS, STATUS_LAGS
from tocsin.plans.panel import (
    CORE_COLUMNS,
    CORE_FEATURE_NAMES,
    PANEL_KEY,
    SEED,
    filter_hour_range,
    core_panel_by_week,
    core_sources,
    feature_array,
    panel_rows,
)
from tocsin.sources import store

HISTORY_HOURS = 450 * clock.HOURS_PER_DAY
HOLDOUT_HOURS = clock.HOURS_PER_WEEK


class TimeSeriesFoldConfig(NamedTuple):
    """Expanding-window folds with equal-length test periods; training ends ``gap`` hours before each test period.

    The gap prevents the lag features of test rows from overlapping the training period.
    """

    folds: int
    gap: int
    max_train_hours: int | None = None


SHARED_FOLDS = TimeSeriesFoldConfig(
    folds=10, gap=clock.HOURS_PER_DAY, max_train_hours=HISTORY_HOURS
)
REGION_FOLDS = TimeSeriesFoldConfig(folds=5, gap=clock.HOURS_PER_WEEK)


def split_holdout(panel: DataFrame, now: int | None = None) -> DataFrame:
    """Return the 450 days up to hour ``now``, with ``role`` set to 'test' for the last week and 'train' otherwise.

    ``now`` defaults to the panel's latest hour. The boundary hour is excluded from both sets.
    """
    hour = col("utc_hour")
    if now is None:
        now = panel.agg(clock.hour_no(F.max(hour))).first()[0] or 0
    cutoff = clock.utc_datetime(now - HOLDOUT_HOURS)
    role = when(hour < cutoff, "train").otherwise("test")
    return (
        filter_hour_range(panel, now - HISTORY_HOURS, now)
        .filter(hour != cutoff)
        .withColumn("role", role)
    )


def _weight_counts() -> list[Column]:
    is_alarm = col("alarm") == 1
    is_change = col("alarm") != col("alarm_status_lags")[0]
    return [
        count("*").alias("rows"),
        count_if(is_alarm).alias("alarms"),
        count_if(is_change).alias("changes"),
    ]


def _weights(n_rows: Column, n_alarms: Column, n_changes: Column) -> dict[str, Column]:
    is_alarm = col("alarm") == 1
    is_change = col("alarm") != col("alarm_status_lags")[0]
    imbalance_ratio = (n_rows - n_alarms) / greatest(n_alarms, lit(1))
    transition_weight = when(
        is_change, (n_rows - n_changes) / greatest(n_changes, lit(1))
    ).otherwise(1.0)
    class_weight = when(is_alarm, imbalance_ratio).otherwise(1.0)
    return {
        "transition_weight": transition_weight,
        "class_weight": class_weight,
        "weight": transition_weight * class_weight,
        "balanced_weight": try_divide(
            n_rows / 2, when(is_alarm, n_alarms).otherwise(n_rows - n_alarms)
        ),
        "rounded_class_weight": when(is_alarm, bround(imbalance_ratio, 2)).otherwise(
            1.0
        ),
    }


def compute_sample_weights(train: DataFrame) -> dict[str, Column]:
    """Return sample weight expressions that upweight rare training rows, keyed by name.

    ``transition_weight`` gives hours with a state change the same total weight as all other hours, and
    ``class_weight`` does the same for alarm hours; ``weight`` is their product. ``balanced_weight`` also balances the
    classes, but has a mean of 1.
    """
    return _weights(*map(lit, train.agg(*_weight_counts()).first()))


def build_training_sets(
    panel: DataFrame,
    weighting: str,
    columns: Sequence[str] = CORE_COLUMNS,
    roles: Sequence[Column] | None = None,
) -> DataFrame:
    """Build the input rows for ``boosting.fit_together``, including their ``role`` and ``alarm``.

    Each expression in ``roles`` defines a ``training_set`` of the rows it labels 'train' or 'test'; by default all rows
    form a single training set. ``weighting`` selects the ``weight`` (see ``compute_sample_weights``), which is computed
    from each set's own training rows.
    """
    roles = array(*([lit("train")] if roles is None else roles)).cast("array<string>")
    exploded_df = (
        panel.withColumn("features", feature_array(panel, columns))
        .select("*", posexplode(roles).alias("training_set", "set_role"))
        .dropna(subset="set_role")
    )
    counts = (
        exploded_df.filter(col("set_role") == "train")
        .groupBy("training_set")
        .agg(*_weight_counts())
    )
    weight = _weights(col("rows"), col("alarms"), col("changes"))[weighting]
    # The counts have one row per training set, so they are safe to collect and broadcast.
    return exploded_df.join(
        broadcast(panel.sparkSession.createDataFrame(counts.toArrow())), "training_set"
    ).select(
        "training_set",
        col("set_role").alias("role"),
        "alarm",
        "features",
        col("alarm").alias("label"),
        # If all rows are alarms, or all are state changes, every weight is zero, so fall back to 1.
        when(weight > 0, weight).otherwise(1.0).alias("weight"),
        xxhash64(*PANEL_KEY).alias("row_key"),
    )


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last week and upweight alarm hours and state changes in the training rows."""
    previous_state = F.slice("alarm_status_lags", 1, 1).alias("alarm_status_lags")
    df = split_holdout(
        panel_rows(core_sources(spark, data_dir))
        .select(*PANEL_KEY, "alarm", previous_state)
        .checkpoint()
    )
    is_train = col("role") == "train"
    weights = compute_sample_weights(df.filter(is_train))
    weight_cols = ["transition_weight", "class_weight", "weight", "balanced_weight"]
    return df.select(
        *PANEL_KEY,
        "role",
        *[when(is_train, weights[name]).alias(name) for name in weight_cols],
    )


def split_stratified(
    panel: DataFrame, test_ratio: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Randomly assign ``role`` 'train' or 'test', matching ``test_ratio`` in each class to within one row.

    Rows are ordered by a hash of their key, so partitioning and retries do not change the split. Only the keys are
    sorted to find each class's test boundary; the full rows are not shuffled.
    """
    n_positive, n_negative = panel.agg(
        count_if(col("alarm") == 1), count_if(col("alarm") == 0)
    ).first()
    n_test = when(col("alarm") == 1, round(n_positive * test_ratio)).otherwise(
        round(n_negative * test_ratio)
    )
    order = [xxhash64(lit(seed), *PANEL_KEY), *PANEL_KEY]
    sort_key = struct(order[0].alias("hash"), *PANEL_KEY)
    row_num = col("place")

    # One row per class, with the sort keys on either side of its test/train boundary.
    boundaries = (
        with_row_number(panel.select("alarm", *PANEL_KEY), order, by=["alarm"])
        .filter(row_num.between(n_test, n_test + 1))
        .groupBy("alarm")
        .agg(
            F.max(when(row_num == n_test, sort_key)).alias("last_test"),
            F.max(when(row_num > n_test, sort_key)),
        )
        .toDF("own_class", "last_test", "first_train")
        .checkpoint()
    )
    if boundaries.filter(col("last_test") == col("first_train")).isEmpty():
        annotated_df = panel.join(
            broadcast(boundaries), col("alarm").eqNullSafe(col("own_class")), "left"
        )
        is_test = sort_key <= col("last_test")
        helper_cols = boundaries.columns
    else:
        # Duplicate keys span a boundary, so fall back to row numbers to break the tie.
        annotated_df = with_row_number(panel, order, by=["alarm"])
        is_test = row_num <= n_test
        helper_cols = ["place"]
    return annotated_df.withColumn(
        "role", when(is_test, "test").otherwise("train")
    ).drop(*helper_cols)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the panel into 80% training and 20% test rows, stratified by class."""
    labels = (
        panel_rows(core_sources(spark, data_dir))
        .select(*PANEL_KEY, "alarm")
        .checkpoint()
    )
    return split_stratified(labels)


def compute_fold_boundaries(
    panel: DataFrame, config: TimeSeriesFoldConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first hour, last hour and row count of the training and test sets for each group and ``fold``.

    Only hours present in the data are counted, and folds with no training or test hours are dropped. The panel is
    aggregated to one row per group and hour before the window functions run.
    """
    hour = col("utc_hour")
    hourly_df = (
        (panel.repartition(*by) if by else panel)
        .groupBy(*by, hour)
        .agg(count("*").alias("rows"), F.sum("alarm").alias("positives"))
        .withColumn(
            "number", row_number().over(Window.partitionBy(*by).orderBy(hour)) - 1
        )
        .withColumn("hours", count("*").over(Window.partitionBy(*by)))
        .withColumn("fold", explode(sequence(lit(0), lit(config.folds - 1))))
    )

    test_size = floor(col("hours") / (config.folds + 1))
    test_start_offset = col("number") - (
        col("hours") - (config.folds - col("fold")) * test_size
    )
    is_test = (test_start_offset >= 0) & (test_start_offset < test_size)
    is_train = test_start_offset < -config.gap
    if config.max_train_hours is not None:
        is_train &= test_start_offset >= -config.gap - config.max_train_hours
    return (
        hourly_df.groupBy(*by, "fold")
        .agg(
            F.min(when(is_train, hour)).alias("train_start"),
            F.max(when(is_train, hour)).alias("train_end"),
            F.min(when(is_test, hour)).alias("test_start"),
            F.max(when(is_test, hour)).alias("test_end"),
            F.sum(when(is_train, col("rows"))).alias("train_rows"),
            F.sum(when(is_test, col("rows"))).alias("test_rows"),
            F.sum(when(is_test, col("positives"))).alias("test_positives"),
        )
        .dropna(subset=["train_rows", "test_rows"])
    )


def build_fold_roles(
    panel: DataFrame, config: TimeSeriesFoldConfig
) -> dict[int, Column]:
    """Map each fold to an expression for a row's role in that fold: 'train', 'test' or null."""
    boundaries = [
        clock.hour_no(col(name))
        for name in ("train_start", "train_end", "test_start", "test_end")
    ]
    hour, roles = col("utc_hour"), {}
    for fold, *epoch_hours in sorted(
        compute_fold_boundaries(panel, config).select("fold", *boundaries).collect()
    ):
        timestamps = [clock.utc_datetime(epoch_hour) for epoch_hour in epoch_hours]
        roles[fold] = when(hour.between(*timestamps[:2]), "train").when(
            hour.between(*timestamps[2:]), "test"
        )
    return roles


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten expanding-window folds with a one-day gap, using the same boundaries for all regions."""
    return compute_fold_boundaries(
        panel_rows(core_sources(spark, data_dir)), SHARED_FOLDS
    )


def time_folds_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five expanding-window folds with a one-week gap, separately for each region."""
    return compute_fold_boundaries(
        panel_rows(core_sources(spark, data_dir)), REGION_FOLDS, by=["region_id"]
    )


def standardise(panel: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Replace each core feature with its z-score. Return no rows if ``scaling_stats`` is empty."""
    stats_by_feature = {
        row.feature: (row.mean, row.deviation) for row in scaling_stats.collect()
    }

    def z_score(value: Column, feature: str) -> Column:
        mean, stddev = stats_by_feature.get(feature, (0.0, 1.0))
        return (value - mean) / stddev

    array_cols = {"alarm_status_lags": STATUS_LAGS, "alarms_count_lags": COUNT_LAGS}
    scaled_cols = {
        name: z_score(col(name), name)
        for name in CORE_COLUMNS
        if name not in array_cols
    }
    for name, lag_names in array_cols.items():
        scaled_cols[name] = array(
            *[
                z_score(get(name, index), feature)
                for index, feature in enumerate(lag_names)
            ]
        )
    return panel.withColumns(scaled_cols).filter(lit(bool(stats_by_feature)))


def panel_standardise(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save scaling statistics on the rows before the holdout week, then standardise all panel features."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    panel = core_panel_by_week(spark, data_dir, store_dir).drop("period")
    last_hour = panel.agg(clock.hour_no(F.max("utc_hour"))).first()[0] or 0
    train = panel.filter(
        col("utc_hour") < clock.utc_datetime(last_hour - HOLDOUT_HOURS)
    )

    is_constant = col("least") == col("greatest")
    scaling_stats = array_moments(
        train, feature_array(train, CORE_COLUMNS), col("alarm")
    ).select(
        get(lit(CORE_FEATURE_NAMES), "position").alias("feature"),
        when(is_constant, col("least")).otherwise(col("mean")).alias("mean"),
        when(is_constant, 1.0).otherwise(sqrt("variance")).alias("deviation"),
    )
    with store.new_version(spark, f"{store_dir}/feature_scaling") as folder:
        scaling_stats.write.parquet(folder)
    return standardise(panel, spark.read.parquet(folder))


JOBS = [
    training_weights,
    stratified_split,
    time_folds,
    time_folds_by_region,
    panel_standardise,
]
