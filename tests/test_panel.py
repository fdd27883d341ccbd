"""Tests for panel profiling jobs with no exact SQL equivalent, and for train/test splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.support import (
    assert_quartiles,
    assert_same_rows,
    to_pandas,
    to_records,
    settings,
    utc,
)
from tocsin.functions import clock
from tocsin.plans import splits
from tocsin.plans.panel import (
    CORE_COLUMNS,
    CORE_FEATURE_NAMES,
    PANEL_KEY,
    filter_hour_range,
    core_panel_by_week,
    panel_class_quartiles,
    panel_sample,
)


def hours(spark, *range_args):
    hour = clock.epoch_hour_to_timestamp(col("id"))
    is_alarm = col("id") % 7 == 0
    return (
        spark.range(*range_args)
        .select(lit(1), hour, is_alarm.cast("int"))
        .toDF(*PANEL_KEY, "alarm")
    )


def get_fold_boundaries(df, fold_config):
    boundary_cols = [
        clock.hour_no(col(name))
        for name in ("train_start", "train_end", "test_start", "test_end")
    ]
    return splits.compute_fold_boundaries(df, fold_config).select(
        "fold", *boundary_cols
    )


def test_hour_range_filter_prunes_weekly_partitions(spark, sample, panel, tmp_path):
    weekly_df = core_panel_by_week(spark, sample, str(tmp_path))
    for file in tmp_path.glob("core_panel/*/period=2025-03-17/*.parquet"):
        file.write_text("deliberately damaged for the test")
    with pytest.raises(Exception, match="2025-03-17"):
        weekly_df.collect()
    sunday = utc("2025-03-30 23:00")
    monday = utc("2025-03-31 00:00")
    filtered_df = filter_hour_range(
        weekly_df,
        clock.datetime_to_epoch_hour(sunday),
        clock.datetime_to_epoch_hour(monday),
    )
    assert_same_rows(
        filtered_df.drop("period"), panel.where(col("utc_hour").isin(sunday, monday))
    )


def test_class_quartiles_per_weekday_and_overall(spark, sample, panel):
    panel_pdf = to_pandas(panel)
    quartile_rows = to_records(panel_class_quartiles(spark, sample))
    assert len(quartile_rows) == 2 * 2 * 8
    for row in quartile_rows:
        day_mask = (panel_pdf["day_of_week"] == row["day_of_week"]) | (
            row["day_of_week"] == -1
        )
        values = panel_pdf.loc[
            day_mask & (panel_pdf["alarm"] == row["alarm"]), row["feature"]
        ]
        assert row["row_count"] == len(values)
        assert_quartiles(row, values, 0.005)


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(
    spark, sample, panel
):
    sampled_df = panel_sample(spark, sample, count=2000).checkpoint()
    assert sampled_df.intersect(panel.select(*sampled_df.columns)).count() == 2000
    for column in ("alarm", "region_id"):
        sample_freqs, panel_freqs = [
            to_pandas(df)[column].value_counts(normalize=True)
            for df in (sampled_df, panel)
        ]
        assert (sample_freqs - panel_freqs).abs().max() < 0.025
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(panel_sample(spark, sample, count=2000), sampled_df)
    assert (
        not panel_sample(spark, sample, count=2000, seed=1)
        .exceptAll(sampled_df)
        .isEmpty()
    )
    assert panel_sample(spark, sample, count=panel.count() + 1).count() == panel.count()


def test_stratified_split_covers_all_panel_rows(spark, sample, panel):
    split_df = splits.stratified_split(spark, sample)
    assert_same_rows(split_df.drop("role"), panel.select(*PANEL_KEY, "alarm"))
    assert split_df.where(col("role") == "test").count() == pytest.approx(
        panel.count() / 5, abs=1
    )


def test_stratified_split_assigns_20_percent_of_each_class_to_test_set(
    spark, many_slices
):
    df = hours(spark, 20_003)
    split_df = splits.split_stratified(df)
    assert_same_rows(split_df, splits.split_stratified(df.repartition(5)))
    for _, class_pdf in to_pandas(split_df).sort_values("utc_hour").groupby("alarm"):
        is_test = class_pdf["role"] == "test"
        assert abs(is_test.sum() - len(class_pdf) / 5) <= 0.5
        assert is_test[: len(class_pdf) // 2].mean() == pytest.approx(0.2, abs=0.03)


def test_folds_use_expanding_window_with_gap(spark):
    expected = [(0, 0, 3, 6, 11), (1, 0, 9, 12, 17), (2, 0, 15, 18, 23)]
    assert_same_rows(
        get_fold_boundaries(hours(spark, 24), splits.TimeSeriesFoldConfig(3, gap=2)),
        expected,
    )


def test_folds_count_observed_hours_cap_training_size_and_preserve_fold_ids(spark):
    sparse_hours_df = hours(spark, 0, 240, 10)
    expected = [(1, 0, 40, 120, 170), (2, 30, 100, 180, 230)]
    assert_same_rows(
        get_fold_boundaries(
            sparse_hours_df, splits.TimeSeriesFoldConfig(3, gap=7, max_train_hours=8)
        ),
        expected,
    )
    assert get_fold_boundaries(
        hours(spark, 3), splits.TimeSeriesFoldConfig(3, gap=0)
    ).isEmpty()


def test_holdout_excludes_split_hour_and_rows_outside_history_window(spark):
    now = 20_000
    hour = clock.hour_no(col("utc_hour"))
    bounds_df = (
        splits.split_holdout(hours(spark, 21_000), now)
        .groupBy("role")
        .agg(F.min(hour), F.max(hour))
    )
    assert_same_rows(
        bounds_df,
        [("train", now - splits.HISTORY_HOURS, now - 169), ("test", now - 167, now)],
    )


def test_standardisation_uses_statistics_from_before_final_week(spark, sample, panel):
    panel_pdf = to_pandas(panel).sort_values(PANEL_KEY)
    scaled_pdf = to_pandas(splits.panel_standardise(spark, sample)).sort_values(
        PANEL_KEY
    )
    features = by_hand.build_feature_matrix(panel_pdf, CORE_COLUMNS)
    train_features = features[
        panel_pdf["utc_hour"] < panel_pdf["utc_hour"].max() - np.timedelta64(168, "h")
    ]
    expected = (features - train_features.mean(axis=0)) / np.where(
        np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), 1
    )
    assert features.shape[1] == len(CORE_FEATURE_NAMES) == 71
    np.testing.assert_allclose(
        by_hand.build_feature_matrix(scaled_pdf, CORE_COLUMNS), expected, atol=1e-9
    )
