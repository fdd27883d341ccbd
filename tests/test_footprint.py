"""Tests that shuffle and on-disk sizes stay small relative to the size of the feature data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    timestamp_seconds,
    xxhash64,
)

from tests.support import assert_same_rows, shuffled_rows
from tocsin.plans import splits, topics, training, weather
from tocsin.sources import store

ROWS, WIDTH = 30_000, 40


def get_checkpoint_sizes(spark):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return {path: path.stat().st_size for path in checkpoint_dir.glob("rdd-*/part-*")}


def checkpoint_bytes_since(spark, sizes_before):
    return sum(
        size
        for path, size in get_checkpoint_sizes(spark).items()
        if path not in sizes_before
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return a single training set with 16 distinct values per feature."""
    features = array(*[pmod(xxhash64("id", lit(i)), lit(16)) / 7 for i in range(WIDTH)])
    return spark.range(ROWS, numPartitions=2).select(
        lit(0).alias("training_set"),
        features.alias("features"),
        (features[0] + features[1] + col("id") % 3 > 3).cast("int").alias("label"),
        lit(1.0).alias("weight"),
        xxhash64("id").alias("row_key"),
    )


@pytest.fixture(scope="module")
def wide_panel(rows):
    return rows.select(
        col("row_key").alias("region_id"),
        timestamp_seconds(lit(0)).alias("utc_hour"),
        col("label").alias("alarm"),
        col("features").alias("values"),
    )


def test_stratified_split_shuffles_only_keys(spark, wide_panel):
    with shuffled_rows(spark, "shuffleWriteBytes") as shuffle_bytes:
        role_counts = (
            splits.split_stratified(wide_panel)
            .groupBy("role")
            .agg(count("values"))
            .collect()
        )
    assert (
        dict(role_counts)["test"] == pytest.approx(0.2 * ROWS, abs=1)
        and sum(shuffle_bytes) < WIDTH * ROWS
    )


def test_stratified_split_preserves_ratio_with_duplicate_keys(wide_panel):
    duplicates_df = wide_panel.limit(10).withColumns(
        {"region_id": lit(1), "alarm": lit(0)}
    )
    assert dict(
        splits.split_stratified(duplicates_df).groupBy("role").count().collect()
    ) == {"train": 8, "test": 2}


def test_single_fit_gives_same_metrics_without_checkpointing_vectors(spark, planted):
    def fit_and_count(train_df, vectors_df):
        return training.count_predictions(
            [DecisionTreeClassifier(maxDepth=2, seed=1).fit(train_df)], vectors_df
        )

    metrics, checkpoint_bytes = [], []
    for single_fit in (False, True):
        sizes_before = get_checkpoint_sizes(spark)
        cv_args = (
            planted,
            splits.TimeSeriesFoldConfig(1, gap=10),
            "weight",
            fit_and_count,
        )
        metrics.append(
            training.cross_validate(
                *cv_args, ["signal", "noise"], single_fit=single_fit
            )
        )
        checkpoint_bytes.append(checkpoint_bytes_since(spark, sizes_before))
    assert_same_rows(*metrics)
    assert checkpoint_bytes[1] < checkpoint_bytes[0] / 2


def test_parquet_checkpoint_preserves_rows_and_is_smaller_than_native_checkpoint(
    spark, wide_panel
):
    sizes_before = get_checkpoint_sizes(spark)
    checkpointed_df = wide_panel.checkpoint()
    parquet_df = store.checkpoint_to_parquet(wide_panel)
    parquet_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in parquet_df.inputFiles()
    )
    assert (
        parquet_df.exceptAll(checkpointed_df).isEmpty() and parquet_df.count() == ROWS
    )
    assert parquet_bytes < checkpoint_bytes_since(spark, sizes_before) / 3


def test_term_frequency_partitions_scale_with_word_count(spark, monkeypatch):
    words = array(*[(col("id") % modulus).cast("string") for modulus in range(2, 12)])
    documents_df = spark.range(400, numPartitions=1).select("id", words.alias("words"))
    vocabulary_df = topics.fit_vocabulary(documents_df).checkpoint()
    expected_df = topics.compute_term_frequencies(
        documents_df, "id", vocabulary_df
    ).checkpoint()
    monkeypatch.setattr(topics, "WORDS_PER_TASK", 50)
    actual_df = topics.compute_term_frequencies(
        documents_df, "id", topics.fit_vocabulary(documents_df)
    )
    assert actual_df.rdd.getNumPartitions() >= 80
    assert_same_rows(actual_df, expected_df)


@pytest.fixture
def checkpointed_columns(rows, monkeypatch):
    """Record the column names of every DataFrame checkpointed during a test."""
    column_sets = []
    original_checkpoint = type(rows).checkpoint
    monkeypatch.setattr(
        type(rows),
        "checkpoint",
        lambda df: column_sets.append(set(df.columns)) or original_checkpoint(df),
    )
    return column_sets


def test_feature_ranking_does_not_checkpoint_vectors(
    spark, panel, checkpointed_columns, monkeypatch
):
    monkeypatch.setattr(training, "core_panel_by_week", lambda *_: panel)
    ranking_df = training.model_feature_ranking(spark, "", trees=1)
    assert ranking_df.filter(col("model") == "least_squares").count() == 20
    assert not any("features" in columns for columns in checkpointed_columns)


def test_top_feature_weights_does_not_checkpoint_vectors(
    spark, panel, checkpointed_columns, monkeypatch
):
    monkeypatch.setattr(training, "core_panel_by_week", lambda *_: panel)
    assert training.top_feature_weights(spark, "").count() == 40
    assert not any("features" in columns for columns in checkpointed_columns)
