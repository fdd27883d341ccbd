"""End-to-end tests for the stores and scheduled jobs, run through the CLI as in a deployment."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import assert_same_rows, to_pandas, to_records, to_tuples, utc
from tocsin.cli import main
from tocsin.functions import clock
from tocsin.plans import chat, weather
from tocsin.plans.panel import feature_panel_build, panel_rows
from tocsin.sources import store

NOW = "2025-04-06T12:30"
WEEK_START = "2025-03-30T13:00"
NUM_TREES = 12
NOW_HOUR = clock.datetime_to_epoch_hour(utc("2025-04-06 09:00"))


@pytest.fixture(scope="module")
def deployment(tmp_path_factory):
    return str(tmp_path_factory.mktemp("deployment"))


@pytest.fixture(scope="module")
def full_panel(spark, sample, deployment):
    return feature_panel_build(spark, sample, deployment)


@pytest.fixture(scope="module")
def command(spark, sample, deployment, full_panel, tmp_path_factory):
    """Set up the deployment and return a function that runs a CLI command and reads its output."""

    def run_command(name, *options):
        output_path = str(tmp_path_factory.mktemp(name) / "result")
        input_args = [] if name == "read" else ["--input", sample]
        assert (
            main(
                [
                    name,
                    *input_args,
                    "--store",
                    deployment,
                    "--output",
                    output_path,
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    assert (
        run_command("setup")
        .where((col("row_count") > 0) & (col("duplicate_keys") == 0))
        .count()
        == 4
    )
    return run_command


@pytest.fixture(scope="module")
def first_training(command):
    return to_records(command("retrain", "--now", NOW, "--trees", str(NUM_TREES)))


@pytest.fixture(scope="module")
def scores(command, first_training):
    return command("score", "--start", WEEK_START, "--now", NOW)


def test_full_panel_extends_core_panel_without_nulls(full_panel, panel):
    assert_same_rows(full_panel.select(*panel.columns), panel)
    assert full_panel.dropna().count() == panel.count()


def test_read_command_supports_inclusive_and_open_ended_ranges(command):
    def read_bounds(store_name, column, *options):
        (bounds,) = to_tuples(
            command("read", store_name, *options).agg(F.min(column), F.max(column))
        )
        return [str(bound) for bound in bounds]

    range_args = ("--start", WEEK_START, "--end", NOW)
    assert read_bounds("weather", "local_hour", *range_args) == [
        "2025-03-30 13:00:00",
        "2025-04-06 12:00:00",
    ]
    assert read_bounds("chat", "utc_hour", "--start", WEEK_START) == [
        "2025-03-30 10:00:00",
        read_bounds("chat", "utc_hour")[1],
    ]
    min_date, max_date = read_bounds("reports", "report_date", "--end", WEEK_START)
    assert (
        min_date == read_bounds("reports", "report_date")[0]
        and max_date <= "2025-03-30"
    )


def test_panel_built_from_stores_matches_full_build(command, full_panel):
    recent_df = command("panel", "--start", WEEK_START, "--now", NOW)
    assert_same_rows(
        recent_df, full_panel.where(col("utc_hour") >= utc("2025-03-30 10:00"))
    )


def test_first_model_is_promoted_and_reproduces_metrics_after_loading(
    first_training, scores
):
    (metrics,), scores_pdf = first_training, to_pandas(scores)
    assert metrics["promoted"] and (
        metrics["test_rows"],
        metrics["test_positives"],
    ) == (len(scores_pdf), scores_pdf["alarm"].sum())
    assert metrics["roc_auc"] == pytest.approx(
        by_hand.roc_auc(scores_pdf["alarm"], scores_pdf["probability"])
    )
    assert metrics["f1"] == pytest.approx(
        by_hand.f1(scores_pdf["alarm"], scores_pdf["probability"] > 0.5)
    )


def test_hourly_forecast_matches_panel_scores_at_step_zero_and_is_published(
    command, scores
):
    forecast_df = command("forecast", "--now", NOW)
    assert_same_rows(
        forecast_df.dropna().groupBy("region_id").count().select("count").distinct(),
        [(25,)],
    )
    first_step_df = forecast_df.where(forecast_df.step == 0).select(
        "region_id", "utc_hour", "raw_probability"
    )
    scored_df = scores.join(first_step_df, ["region_id", "utc_hour"], "left_semi")
    assert_same_rows(
        first_step_df, scored_df.select("region_id", "utc_hour", "probability")
    )
    published_df = command("current", "--now", "2025-04-06T13:10").select(
        "region", "slot", "published_probability"
    )
    assert_same_rows(
        published_df,
        forecast_df.where(forecast_df.step > 0).select("region", "slot", "probability"),
    )
