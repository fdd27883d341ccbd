"""Tests that streaming jobs match batch results for any input order or batching, and after a mid-batch failure."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from tests.support import assert_same_rows, table, wall
from tocsin.plans.panel import panel_core
from tocsin.sources import store
from tocsin.streaming import chat, feeds

# (streaming job, source table, last table committed in each micro-batch)
STREAMS = [
    (feeds.stream_alarm_hours, "alert_feed", "alarm_hours"),
    (feeds.stream_alert_sessions, "alert_feed", "alarm_periods"),
    (feeds.stream_open_alerts, "alert_feed", "alert_states"),
    (feeds.stream_weather_upsert, "weather_pulls", "region_weather"),
    (chat.stream_chat_dedupe, "chat_messages", "messages"),
    (chat.stream_chat_hourly, "chat_messages", "hourly_counts"),
    (chat.stream_chat_sliding_counts, "chat_messages", "sliding_counts"),
    (chat.stream_late_messages, "chat_messages", "lateness"),
]


def test_upsert_keeps_alarm_periods_disjoint_and_rewrites_only_changed_partitions(
    spark, store_dir
):
    def to_timestamp(offset_hours):
        return wall("2025-01-03") + timedelta(hours=offset_hours)

    rng = random.Random(3)
    starts = [rng.randrange(400) for _ in range(60)]
    batches = [
        [(1, 10, 11), (1, 70, 72), (1, 200, 201), (2, 0, 300), (3, 23, 24)],
        [(1, 10.5, 12), (1, 72, 72), (3, 24, 25)],
        [(2, 5, 6)],
        [],
        [(1, 72, 200), (1, 72, 200)],
        *[
            [
                (start % 4, start, start + rng.choice([0, 3, 30]))
                for start in starts[offset::2]
            ]
            for offset in (0, 1)
        ],
    ]
    all_rows, previous_periods, path = [], set(), f"{store_dir}/alarm_periods"
    for batch in batches:
        batch_rows = [
            (region, to_timestamp(start), to_timestamp(end), 1)
            for region, start, end in batch
        ]
        feeds.upsert_alarm_periods(
            table(
                spark, batch_rows, feeds.SESSION_SCHEMA.removesuffix(", period date")
            ),
            path,
            {},
        )

        all_rows, expected_periods = sorted(all_rows + batch_rows), []
        for region, start, end, count in all_rows:
            if (
                expected_periods
                and expected_periods[-1][0] == region
                and start <= expected_periods[-1][2]
            ):
                _, start, previous_end, previous_count = expected_periods.pop()
                end, count = max(end, previous_end), previous_count + 1
            expected_periods.append((region, start, end, count))
        assert_same_rows(
            store.read_current(spark, path, feeds.SESSION_SCHEMA).drop("period"),
            expected_periods,
        )

        manifest = store.read_manifest(spark, path)
        written_partitions = {
            day
            for day, (folder,) in manifest["partitions"].items()
            if folder.startswith(manifest["folder"])
        }
        assert written_partitions <= {
            str(end.date()) for _, _, end, _ in previous_periods ^ set(expected_periods)
        }
        previous_periods = set(expected_periods)
