"""Exact ranks, quantiles, histograms and classification metrics for groups too large for one task.

A window function sends each group to a single task. Here groups are range-partitioned instead: each partition is
processed independently, and one summary row per partition carries totals across the boundaries. Range boundaries are
sampled, so partitioned rows are checkpointed before reuse. Grouping columns must not be null.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

# The (label, prediction) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column | str, **values: Column
) -> DataFrame:
    """For each value, add its inclusive running total as ``<name>`` and its group total as ``<name>_total``."""
    partitioned_df = (
        df.repartitionByRange(*by, order_by)
        .withColumn("slice_no", spark_partition_id())
        .checkpoint()
    )

    group_window = Window.partitionBy(*by).orderBy("slice_no")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*by, "slice_no")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *by,
            "slice_no",
            *[
                coalesce(F.sum(name).over(preceding_partitions), lit(0)).alias(
                    f"{name}_carried"
                )
                for name in values
            ],
            *[
                F.sum(name).over(all_partitions).alias(f"{name}_total")
                for name in values
            ],
        )
    )

    running_window = (
        Window.partitionBy(*by, "slice_no")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        .join(offsets, [*by, "slice_no"])
        .withColumns({name: col(name) + col(f"{name}_carried") for name in values})
        .drop("slice_no", *[f"{name}_carried" for name in values])
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number within each group, using a single distributed sort.

    Intended for a small, fixed number of groups, since one row per group and partition is broadcast.
    """
    partitioned_df = (
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"slice_no": spark_partition_id(), "place": monotonically_increasing_id()}
        )
        .checkpoint()
    )
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = coalesce(F.sum("size").over(preceding_partitions), lit(0))
    offsets = (
        partitioned_df.groupBy(*by, "slice_no")
        .agg(F.count("*").alias("size"), F.min("place").alias("first_place"))
        .select(*by, "slice_no", (rows_before + 1 - col("first_place")).alias("shift"))
    )
    return partitioned_df.join(broadcast(offsets), [*by, "slice_no"]).select(
        *df.columns, (col("place") + col("shift")).alias("place")
    )


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute size, mean, range and linearly interpolated quantiles per group from the ``count`` of each ``value``.

    Spark's ``percentile`` holds all of a group's distinct values in one task; ranking by range partition avoids that.
    """
    value, count = col("value"), col("count")
    aggregations = [
        F.sum(count).alias("row_count"),
        (F.sum(value.cast("double") * count) / F.sum(count)).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    for name, probability in quantiles.items():
        position = (col("rank_total") - 1) * probability
        lower = F.min(when(col("rank") > floor(position), value))
        upper = F.min(when(col("rank") > ceil(position), value))
        interpolated = lower + (upper - lower) * F.max(position - floor(position))
        aggregations.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return (
        with_running_totals(counts, by, value, rank=count)
        .groupBy(*by)
        .agg(*aggregations)
    )


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the value's 0-based index among ``bins`` equal-width bins from ``low`` to ``high``.

    Unlike with ``width_bucket``, the last bin includes ``high``, and a zero-width range is a single bin.
    """
    scaled = coalesce(try_divide(bins * (value - low), high - low), lit(0))
    return least(floor(scaled), lit(bins - 1)).cast("int")


def histogram(
    df: DataFrame, value: Column, bins: int, weight: str | None = None
) -> DataFrame:
    """Count rows in equal-width bins over a value's range, including empty bins.

    Returns no rows if there are no non-null values.
    """
    counts = (
        df.filter(value.isNotNull())
        .groupBy(value.alias("value"))
        .agg(F.sum(weight or lit(1)).alias("row_count"))
        .checkpoint()
    )
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    low = lit(min_value).cast("double")
    high = lit(max_value).cast("double")
    all_bins = df.sparkSession.range(0 if min_value is None else bins, numPartitions=1)
    return (
        counts.select(
            bin_index(col("value"), low, high, bins).alias("bin"), "row_count"
        )
        .unionByName(
            all_bins.select(
                col("id").cast("int").alias("bin"), lit(0).alias("row_count")
            )
        )
        .groupBy("bin")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            "bin",
            (low + col("bin") * (high - low) / bins).alias("bin_start"),
            (low + (col("bin") + 1) * (high - low) / bins).alias("bin_end"),
            "row_count",
        )
    )


def density_grid(
    df: DataFrame, axes: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-empty cell (``<axis>_bin``) of a grid common to all groups, with their ``share`` of the group.

    Values are rounded to integer tenths so that floating-point error does not affect bin edges.
    """
    tenths = {axis: F.round(col(axis) * 10) for axis in axes}
    points = df.groupBy(*by, *axes).count().withColumns(tenths).checkpoint()
    ranges = points.agg(*[array(F.min(axis), F.max(axis)) for axis in axes]).first()
    bin_cols = [
        bin_index(
            col(axis), lit(low).cast("double"), lit(high).cast("double"), bins
        ).alias(f"{axis}_bin")
        for axis, (low, high) in zip(axes, ranges, strict=True)
    ]
    return (
        points.groupBy(*by, *bin_cols)
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share", col("row_count") / F.sum("row_count").over(Window.partitionBy(*by))
        )
    )


def hexbin_grid(df: DataFrame, x_col: str, y_col: str, grid_size: int) -> DataFrame:
    """Count rows in the non-empty hexagonal bins over two columns' ranges, with their centres and ``share``.

    The grid is ``grid_size`` hexagons wide, and its height makes them roughly regular in a square plot. ``<axis>_step``
    is a hexagon's offset from the axis minimum in half-spacings, so its two steps are both even or both odd. Each row
    is assigned to the closer of its nearest even and odd centres, with ties going to the odd one. Values are rounded to
    integer tenths, which makes ties exact. Rows with a null coordinate are ignored, and a constant column has step 0.
    """
    axis_bins = {x_col: grid_size, y_col: max(1, int(grid_size / math.sqrt(3)))}
    points = (
        df.groupBy(*[F.round(col(axis) * 10).alias(axis) for axis in axis_bins])
        .count()
        .dropna()
        .checkpoint()
    )
    total, *ranges = points.agg(
        F.sum("count"), *[array(F.min(axis), F.max(axis)) for axis in axis_bins]
    ).first()
    lows = {axis: low or 0 for axis, (low, _) in zip(axis_bins, ranges, strict=True)}
    spans = {
        axis: (high or 0) - lows[axis] or 1
        for axis, (_, high) in zip(axis_bins, ranges, strict=True)
    }

    # Positions are measured in steps and scaled by the axis span to keep them integral.
    positions = {
        axis: 2 * count * (col(axis) - lows[axis]) for axis, count in axis_bins.items()
    }
    even = {
        axis: 2 * floor((positions[axis] + spans[axis]) / (2 * spans[axis]))
        for axis in axis_bins
    }
    odd = {
        axis: 2 * least(floor(positions[axis] / (2 * spans[axis])), lit(count - 1)) + 1
        for axis, count in axis_bins.items()
    }

    def squared_distance(centre: Mapping[str, Column]) -> Column:
        dx = (positions[x_col] - centre[x_col] * spans[x_col]) * spans[y_col]
        dy = (positions[y_col] - centre[y_col] * spans[y_col]) * spans[x_col]
        return dx * dx + 3 * dy * dy

    is_even = squared_distance(even) < squared_distance(odd)
    steps = [
        when(is_even, even[axis]).otherwise(odd[axis]).cast("int").alias(f"{axis}_step")
        for axis in axis_bins
    ]
    centres = {
        axis: (lows[axis] + col(f"{axis}_step") * spans[axis] / (2 * count)) / 10
        for axis, count in axis_bins.items()
    }
    counts = points.groupBy(*steps).agg(F.sum("count").alias("row_count"))
    return counts.withColumns(centres | {"share": col("row_count") / (total or 1)})


def confusion_counts(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the four ``OUTCOMES`` per group from the ``alarm`` label and the ``prediction``, both 0 or 1.

    Rows are weighted by the ``weight`` column if one is given.
    """
    row_weight = col(weight) if weight else lit(1)
    counts = []
    for name, (label, prediction) in OUTCOMES.items():
        matches = (col("alarm") == label) & (col("prediction") == prediction)
        counts.append(coalesce(F.sum(when(matches, row_weight)), lit(0)).alias(name))
    return predictions.groupBy(*by).agg(*counts)


def with_count_metrics(counts: DataFrame) -> DataFrame:
    """Add totals, precision, recall, F1 and Matthews correlation to confusion counts. Undefined metrics are 0."""
    tp, fp, fn, tn = [col(name).cast("double") for name in OUTCOMES]
    metrics = {
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        "f1": try_divide(2 * tp, 2 * tp + fp + fn),
        "mcc": try_divide(
            tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }
    return (
        counts.withColumn("positives", col("tp") + col("fn"))
        .withColumn("cases", col("positives") + col("fp") + col("tn"))
        .withColumns(metrics)
        .fillna(0.0, list(metrics))
    )


def evaluate_predictions(
    predictions: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute all count metrics, plus exact ``roc_auc`` (null with one class) and ``average_precision`` from ``score``.

    MLlib's evaluator bins scores, interpolates precision and needs one job per group. This function instead counts
    samples per distinct score and accumulates the counts in descending score order.
    """
    per_score = confusion_counts(predictions, [*by, "score"], weight)
    positives = col("tp") + col("fn")
    negatives = col("fp") + col("tn")
    ranked_df = with_running_totals(
        per_score, by, desc("score"), hits=positives, misses=negatives
    )

    cumulative_tp = col("hits")
    cumulative_fp = col("misses")
    concordant_pairs = F.sum(negatives * (cumulative_tp - positives / 2))
    precision_sum = F.sum(positives * (cumulative_tp / (cumulative_tp + cumulative_fp)))
    totals = ranked_df.groupBy(*by).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in OUTCOMES],
        try_divide(
            concordant_pairs, F.max(cumulative_tp).cast("double") * F.max(cumulative_fp)
        ).alias("roc_auc"),
        coalesce(try_divide(precision_sum, F.max(cumulative_tp)), lit(0.0)).alias(
            "average_precision"
        ),
    )
    return with_count_metrics(totals)


def array_moments(df: DataFrame, values: Column, target: Column) -> DataFrame:
    """Compute population ``mean``, ``variance``, ``least`` and ``greatest`` per ``position`` of arrays of doubles.

    Also returns the ``covariance`` with the target and the ``target_variance``. Tasks pre-aggregate each batch to avoid
    exploding the arrays. The arrays must have equal lengths and contain no nulls.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            targets = batch["target"].to_numpy()
            mean = matrix.mean(axis=0)
            ones = np.ones(matrix.shape[1])
            centred = matrix - mean
            yield pa.record_batch(
                {
                    "position": np.arange(len(ones), dtype=np.int32),
                    "size": ones * len(batch),
                    "mean": mean,
                    "variance": np.einsum("ij,ij->j", centred, centred) / len(batch),
                    "least": matrix.min(axis=0),
                    "greatest": matrix.max(axis=0),
                    "target_mean": ones * targets.mean(),
                    "target_variance": ones * targets.var(),
                    "covariance": np.einsum(
                        "i,ij->j", targets - targets.mean(), centred
                    )
                    / len(batch),
                }
            )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("size") * value) / F.sum("size")

    def offset_from_global_mean(name: str) -> Column:
        window = Window.partitionBy("position")
        return col(name) - F.sum(col("size") * col(name)).over(window) / F.sum(
            "size"
        ).over(window)

    schema = """
        position int, size double, mean double, variance double, least double, greatest double, target_mean double,
        target_variance double, covariance double
    """
    offset = col("offset")
    target_offset = col("target_offset")
    return (
        df.select(values.alias("values"), target.cast("double").alias("target"))
        .mapInArrow(summarise_batches, schema)
        .withColumns(
            {
                "offset": offset_from_global_mean("mean"),
                "target_offset": offset_from_global_mean("target_mean"),
            }
        )
        .groupBy("position")
        .agg(
            weighted_mean(col("mean")).alias("mean"),
            weighted_mean(col("variance") + offset * offset).alias("variance"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            weighted_mean(col("covariance") + offset * target_offset).alias(
                "covariance"
            ),
            weighted_mean(col("target_variance") + target_offset * target_offset).alias(
                "target_variance"
            ),
        )
    )
