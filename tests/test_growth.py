"""Tests that steps whose cost scales with table size limit data movement without changing results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, to_pandas, shuffled_rows
from tocsin.operators import statistics
from tocsin.plans import forecast, splits, topics, weather
from tocsin.plans.panel import PanelSources, core_panel_by_week, panel_rows
from tocsin.sources import store
from tocsin.streaming import feeds

CITIES, HOURS = 20, 1000
ROWS, FIRST_HOUR = CITIES * HOURS, 480_000


def noise(salt):
    return xxhash64("id", lit(salt)) / 2.0**63


@pytest.fixture
def sources(spark):
    """Return prepared inputs for a panel of about ROWS rows with incompressible weather features."""
    region = floor(col("id") / HOURS).alias("region_id")
    hour = (FIRST_HOUR + col("id") % HOURS).alias("hour_no")
    region_hours_df = spark.range(ROWS, numPartitions=2)
    hours = range(FIRST_HOUR, FIRST_HOUR + HOURS)
    return PanelSources(
        regions=spark.range(CITIES).toDF("region_id"),
        links=spark.range(1, CITIES).select(
            col("id").alias("region_id"), (col("id") - 1).alias("neighbor_id")
        ),
        alarmed=region_hours_df.where(noise("alarm") > 0.9).select(region, hour),
        hours=hours,
        weather=region_hours_df.select(
            region,
            hour,
            *[noise(name).alias(name) for name in weather.WEATHER_FEATURES],
        ),
        chat_totals=spark.range(HOURS).select(
            hour, col("id").alias("own_messages"), lit(0).alias("own_threats")
        ),
    )


def test_unused_feature_columns_are_not_shuffled(spark, sources):
    with shuffled_rows(spark, "shuffleWriteBytes") as shuffle_bytes:
        assert panel_rows(sources).count() == CITIES * (HOURS - 24)
    assert sum(shuffle_bytes) < 30 * ROWS


def test_weekly_panel_round_trips_without_storing_per_region_lag_arrays(
    spark, sample, panel, tmp_path
):
    weekly_df = core_panel_by_week(spark, sample, str(tmp_path))
    partition_df = spark.read.parquet(str(next(tmp_path.glob("core_panel/*/period=*"))))
    assert not [
        name for name, dtype in partition_df.dtypes if dtype.startswith("array")
    ]
    assert weekly_df.drop("period").dtypes == panel.dtypes
    assert_same_rows(weekly_df.drop("period"), panel)


def test_scoring_stream_trains_from_parquet(spark, sample, monkeypatch):
    def fake_holdout_model(panel, trees):
        assert any("period=" in uri for uri in panel.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(feeds, "holdout_model", fake_holdout_model)
    with pytest.raises(InterruptedError):
        feeds.stream_hour_scoring(spark, sample)


def test_moments_pooled_across_batches_match_full_dataset(spark):
    values = array(1e6 + noise(0), col("id") * 1.0, lit(0.1))
    df = spark.range(5000, numPartitions=7).select(
        values.alias("values"), (col("id") > 900).alias("target")
    )
    moments_pdf = to_pandas(
        statistics.array_moments(df, col("values"), col("target")).orderBy("position")
    )
    matrix = np.stack(to_pandas(df)["values"])
    target = to_pandas(df)["target"].to_numpy(float)
    covariance = (target - target.mean()) @ (matrix - matrix.mean(axis=0)) / len(target)
    expected = [
        matrix.mean(axis=0),
        matrix.var(axis=0),
        matrix.min(axis=0),
        matrix.max(axis=0),
        covariance,
    ]
    columns = ["mean", "variance", "least", "greatest", "covariance"]
    np.testing.assert_allclose(moments_pdf[columns].T, expected, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(moments_pdf["target_variance"], target.var())


def test_standardisation_does_not_explode_features(spark, panel, monkeypatch):
    monkeypatch.setattr(splits, "core_panel_by_week", lambda *_: panel)
    monkeypatch.setattr(
        F, "posexplode", lambda _: pytest.fail("The features were exploded.")
    )
    assert splits.panel_standardise(spark, "").count() == panel.count()


def test_forecast_horizon_checkpoints_only_rows_from_origin_onwards(
    spark, sources, monkeypatch
):
    row_counts, original_checkpoint = [], (df_class := type(sources.regions)).checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: row_counts.append(df.count()) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        forecast, "core_sources", lambda *_: sources._replace(hours=sources.hours[:-30])
    )
    assert forecast.forecast_horizon_base(spark, "").count() == 25 * CITIES
    assert max(row_counts) <= 25 * CITIES


def test_rare_ngrams_are_pruned_before_exact_counting(spark, monkeypatch):
    monkeypatch.setattr(topics, "PHRASE_BUCKETS", 1024)
    common_words = when(col("id") % 20 == 0, lit(["air", "alert"])).otherwise(
        lit(["all", "clear"])
    )
    rare_words = array(*[concat_ws("-", "id", lit(i)) for i in range(5)])
    documents_df = spark.range(4000, numPartitions=1).select(
        concat(common_words, rare_words).alias("words")
    )
    with shuffled_rows(spark) as shuffle_counts:
        terms = topics.fit_vocabulary(documents_df).select("term", "df").collect()
    assert (
        dict(terms) == {"air alert": 200, "all clear": 3800}
        and sum(shuffle_counts) < 2000
    )
