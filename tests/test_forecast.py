import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from tests.support import (
    assert_same_rows,
    to_records,
    settings,
    shuffled_rows,
    table,
    utc,
    wall,
)
from tocsin.functions import clock
from tocsin.plans import forecast
from tocsin.sources import store

INITIAL_STATE_SCHEMA = """
    origin bigint, region_id bigint, alarm_status_lags array<int>, alarms_count_lags array<bigint>,
    neighbor_alarm_count bigint, note string
"""
NO_ALARM_LAGS = [0] * 24
REGION_NAME = 'Перша "обл."'


def contagion(state):
    """Stub model that predicts an alarm if a neighbour has one or the region had one 24 hours earlier."""
    is_alarm = (col("neighbor_alarm_count") > 0) | (col("alarm_status_lags")[23] == 1)
    return state.withColumns(
        {"raw_probability": is_alarm.cast("double"), "prediction": is_alarm.cast("int")}
    )


@pytest.fixture
def links(spark):
    return table(spark, [(1, 2), (2, 3)], "region_id bigint, neighbor_id bigint")


def test_predictions_propagate_to_next_step_only_within_same_origin(spark, links):
    past_alarm_lags = [*NO_ALARM_LAGS[:22], 1, 0]
    rows = [
        (origin, 1, past_alarm_lags, past_alarm_lags, 0, "kept") for origin in (10, 11)
    ]
    rows += [
        (origin, region, NO_ALARM_LAGS, past_alarm_lags, 0, "kept")
        for origin, region in [(10, 2), (10, 3), (11, 3)]
    ]
    steps_df = forecast.forecast_recursively(
        table(spark, rows, INITIAL_STATE_SCHEMA), links, contagion, horizon=4
    )
    alarms_df = steps_df.filter(steps_df.prediction == 1).select(
        "origin", "region_id", "step"
    )
    assert_same_rows(alarms_df, [(10, 1, 1), (10, 2, 2), (10, 3, 3), (11, 1, 1)])
    last_step_df = steps_df.filter(
        (steps_df.step == 4) & (steps_df.region_id == 3)
    ).select("origin", "alarms_count_1h_ago", "note")
    assert_same_rows(last_step_df, [(10, 1, "kept"), (11, 0, "kept")])


@pytest.mark.parametrize(
    "limit", [forecast.MAX_BROADCAST_HOURS, 0], ids=["broadcast", "shuffled"]
)
def test_country_lags_switch_from_actuals_to_predictions_at_origin(
    spark, links, monkeypatch, limit
):
    def encode_lags_as_probability(state):
        encoded_lags = array_join(F.slice("alarms_count_lags", 1, 4), "").cast("double")
        return state.withColumns(
            {
                "raw_probability": encoded_lags,
                "prediction": (state.region_id > state.step).cast("int"),
            }
        )

    rows = [
        (10, region, [1] * 24, [7, 8, 9, *NO_ALARM_LAGS[3:]], 0, "")
        for region in (1, 2)
    ]
    monkeypatch.setattr(forecast, "MAX_BROADCAST_HOURS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        steps_df = forecast.forecast_recursively(
            table(spark, rows, INITIAL_STATE_SCHEMA),
            links,
            encode_lags_as_probability,
            horizon=2,
        )
    assert_same_rows(
        steps_df.select("step", "raw_probability").distinct(),
        [(0, 7890.0), (1, 2789.0), (2, 1278.0)],
    )


@pytest.mark.parametrize(
    "lags",
    [
        ([*NO_ALARM_LAGS[1:], None], NO_ALARM_LAGS, 0),
        (NO_ALARM_LAGS, [None, *NO_ALARM_LAGS[1:]], 0),
        (NO_ALARM_LAGS, NO_ALARM_LAGS, None),
    ],
)
def test_forecast_raises_on_null_lag(spark, links, lags):
    with pytest.raises(Exception, match="null lag"):
        forecast.forecast_recursively(
            table(spark, [(10, 1, *lags, "")], INITIAL_STATE_SCHEMA),
            links,
            contagion,
            horizon=1,
        )


def test_forecast_step_shuffles_counts_but_not_state(spark, links, monkeypatch):
    monkeypatch.setattr(forecast, "MIN_TASK_ROWS", 500)
    rows = [
        (origin, region, [int(region == 1)] * 24, NO_ALARM_LAGS, 0, "")
        for origin in (10, 11)
        for region in range(1000)
    ]
    shuffle_totals = []
    for horizon in (1, 24):
        with shuffled_rows(spark) as shuffle_counts:
            steps_df = forecast.forecast_recursively(
                table(spark, rows, INITIAL_STATE_SCHEMA), links, contagion, horizon
            )
        shuffle_totals.append(sum(shuffle_counts))
    assert 0 < shuffle_totals[1] - shuffle_totals[
        0
    ] < 23 * 20 and steps_df.count() == 25 * len(rows)
    assert (
        steps_df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def make_formatted_forecast(spark, origin, probabilities):
    rows = [
        (1, step, clock.utc_datetime(origin + step), probability)
        for step, probability in enumerate(probabilities)
    ]
    steps_df = table(
        spark,
        rows,
        "region_id bigint, step int, utc_hour timestamp, raw_probability double",
    )
    return forecast.format_forecast(
        steps_df, table(spark, [(1, REGION_NAME)], "region_id bigint, region string")
    )


def test_calibration_preserves_order_and_shrinks_probabilities_towards_half(spark):
    raw = [0.0, 0.01, 0.3, 0.5, 0.9, 1.0]
    *calibrated, missing = [
        row.probability
        for row in make_formatted_forecast(spark, 0, [*raw, None])
        .orderBy("step")
        .collect()
    ]
    assert calibrated == sorted(calibrated) and missing is None
    assert all(
        abs(after - 0.5) <= abs(before - 0.5)
        for before, after in zip(raw, calibrated, strict=True)
    )
    assert calibrated[4] == pytest.approx(1 / (1 + 9 ** (-1 / 1.8)))
    assert calibrated[0] == pytest.approx(1 - calibrated[-1]) and calibrated[0] > 0


@pytest.fixture
def issue(spark, store_dir):
    """Provide a function that publishes a forecast and returns its origin hour.

    Each probability is ``step * scale``, so tests can tell which step it came from.
    """

    def publish_at(utc_time, scale=0.01):
        origin = clock.datetime_to_epoch_hour(utc(utc_time))
        steps_df = make_formatted_forecast(spark, origin, [0.5] * 25)
        forecast.publish_snapshots(
            steps_df.withColumn("probability", steps_df.step * scale), store_dir
        )
        return origin

    return publish_at


def test_dst_transition_keeps_latest_step_per_slot_and_omits_skipped_slot(
    spark, issue, store_dir
):
    def read_slot_probabilities(origin):
        published_df = forecast.read_published_slots(spark, store_dir)
        published_df = published_df.filter(
            published_df.snapshot == f"{clock.wall_datetime(origin):%Y%m%d%H%M}"
        )
        return {row.slot: round(row.probability, 2) for row in published_df.collect()}

    autumn = read_slot_probabilities(issue("2024-10-26 21:00"))
    spring = read_slot_probabilities(issue("2025-03-29 22:00"))
    assert (len(autumn), autumn["00:00"], autumn["03:00"], autumn["23:00"]) == (
        24,
        0.0,
        0.04,
        0.24,
    )
    assert (len(spring), spring["00:00"], spring["01:00"], spring.get("03:00")) == (
        23,
        0.23,
        0.24,
        None,
    )


def test_republishing_overwrites_only_matching_snapshot(spark, issue, store_dir):
    issue("2025-01-10 10:00")
    issue("2025-01-10 11:00")
    issue("2025-01-10 10:00", scale=0.02)
    evening_rows = to_records(
        forecast.read_published_slots(spark, store_dir).filter(col("slot") == "20:00")
    )
    assert {row["snapshot"]: row["probability"] for row in evening_rows} == {
        "202501101200": 0.16,
        "202501101300": 0.07,
    }
    assert len(evening_rows) == 2
    (snapshot_file,) = Path(store.get_current_folder(spark, store_dir)).glob(
        "snapshot=202501101200/part-*"
    )
    document = json.loads(snapshot_file.read_bytes())
    assert document["last_prediction_time"] == "2025-01-10 12:00:00"
    assert document["regions_forecast"][REGION_NAME]["12:00"] == 0.48


@pytest.mark.parametrize(
    ("pinned", "bands"),
    [(False, ["critical", "safe"]), (True, ["critical", "critical"])],
)
def test_current_forecast_falls_back_at_most_one_hour_and_reads_one_snapshot(
    spark, issue, store_dir, pinned, bands
):
    regions_df = table(spark, [(REGION_NAME, pinned)], "region string, pinned boolean")
    issue("2025-01-10 09:00")
    issue("2025-01-10 10:00", scale=0.04)
    for hour, probability, band in zip((12, 13), (0.96, 0.04), bands, strict=True):
        current_df = forecast.read_current_forecast(
            regions_df, store_dir, wall(f"2025-01-10 {hour}:00")
        )
        first_slot_df = current_df.filter(current_df.slot_offset == 0).select(
            "snapshot", "is_fallback", "published_probability", "band"
        )
        assert_same_rows(
            first_slot_df, [("202501101200", hour == 13, probability, band)]
        )
        assert current_df.count() == 24 and len(current_df.inputFiles()) == 1
    for hour in (10, 14):
        with pytest.raises(FileNotFoundError, match="No forecast"):
            forecast.read_current_forecast(
                regions_df, store_dir, wall(f"2025-01-10 {hour}:00")
            )
