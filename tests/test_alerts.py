import logging
import random
from datetime import datetime, timedelta

import pytest
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    settings,
    table,
    to_tuples,
    wall,
)
from tocsin.plans import alerts
from tocsin.sources import store

INTERVAL_SCHEMA = (
    "region_id int, start_time timestamp_ntz, end_time timestamp_ntz, alerts bigint"
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_feed_minute_truncates_valid_timestamps_and_returns_null_for_invalid(
    spark, ansi
):
    valid = [
        "2025-03-01T05:16:59",
        "2025-03-01T05:16:05Z",
        "2025-03-01T05:16:05.123456789012Z",
    ]
    invalid = [
        *(
            "2025-02-29T05:16:05",
            "2025-03-01T24:00:00",
            "2025-03-01T05:60:00",
            "2025-03-01T05:16:60",
        ),
        *(
            "2025-03-01T05:16:05+02:00",
            " 2025-03-01T05:16:05",
            "2025-03-01T05:16:05.",
            "2025-03-01",
        ),
        *("0000-01-01T00:00:00", "२०२५-03-01T05:16:05", "", None),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        times = evaluate_expression(
            spark, alerts.feed_minute, valid + invalid, "string"
        )
    assert times == [wall("2025-03-01 05:16")] * len(valid) + [None] * len(invalid)


def test_cleans_external_export_and_logs_duplicates(spark, tmp_path, caplog):
    # These rows are synthetic test data.
    line = "1;;[2, 3];7;Місто;2025-01-01 10:00:00;2025-01-01 10:30:30\r\n"
    open_ended_line = "2;;;7;Місто;2025-01-01 11:00:00;\r\n"
    header = "id;merged;originals;code;region;start;end\r\n"
    (tmp_path / "export.csv").write_bytes(
        (header + 3 * line + open_ended_line).encode()
    )
    with caplog.at_level(logging.INFO, "tocsin"):
        cleaned_df = alerts.clean_alert_export(
            spark, str(tmp_path / "export.csv"), str(tmp_path / "clean")
        )
    assert_same_rows(
        cleaned_df.select("region_city", "duration_min", "day_name"),
        [("Місто", 30.5, "wednesday")],
    )
    assert "2 exact duplicates" in caplog.text


def at(minutes):
    return None if minutes is None else wall("2025-01-01") + timedelta(minutes=minutes)


def make_intervals(spark, intervals):
    return table(
        spark,
        [(region, at(start), at(end), 1) for region, start, end in intervals],
        INTERVAL_SCHEMA,
    )


def reference_merge_intervals(rows):
    merged = []
    for region, start, end, _ in sorted(rows, key=lambda row: row[:2]):
        if merged and merged[-1][0] == region and start <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end or datetime.max), merged[-1][3] + 1
        else:
            merged.append([region, start, end or datetime.max, 1])
    return [
        (region, start, None if end == datetime.max else end, count)
        for region, start, end, count in merged
    ]


def test_merges_adjacent_and_open_ended_intervals(spark):
    intervals = [
        (1, 0, 10),
        (1, 10, 20),
        (1, 21, 21),
        (2, 0, 5),
        (2, 6, None),
        (2, 90_000, 90_010),
    ]
    expected = [
        (1, at(0), at(20), 2),
        (1, at(21), at(21), 1),
        (2, at(0), at(5), 1),
        (2, at(6), None, 2),
    ]
    assert_same_rows(
        alerts.merge_intervals(make_intervals(spark, intervals), "alerts"), expected
    )


def test_merge_intervals_matches_reference_and_is_idempotent(spark, many_slices):
    rng = random.Random(3)
    starts = [
        (rng.choice([1, 1, 1, 2, 3]), 60 * rng.randrange(6000)) for _ in range(600)
    ]
    lengths = rng.choices([0, 60, 600, 30_000], weights=[10, 60, 60, 1], k=len(starts))
    intervals = [
        (region, start, start + length)
        for (region, start), length in zip(starts, lengths, strict=True)
    ]
    df = make_intervals(spark, [*intervals, (3, 200_000, None)])
    merged_df = alerts.merge_intervals(df, "alerts")
    assert_same_rows(merged_df, reference_merge_intervals(to_tuples(df)))
    assert_same_rows(alerts.merge_intervals(merged_df, "alerts"), merged_df)


def search(sources, edges):
    hops, frontier = {}, set(sources)
    for distance in range(len(edges) + 1):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in hops
        }
    return hops
