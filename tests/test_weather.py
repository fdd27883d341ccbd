import csv
import json
import logging
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.made_up import with_row_numbers, make_weather_payload, make_payload_hour
from tests.support import (
    assert_quartiles,
    assert_same_rows,
    to_records,
    table,
    wall,
)
from tocsin.plans import weather
from tocsin.sources import store

START = wall("2025-01-01")


def with_line_numbers(readings):
    return [row | {"line_no": line_no} for line_no, row in enumerate(readings)]


def test_payload_with_trailing_data_yields_no_rows(spark):
    # Synthetic payloads; all but the first two are deliberately malformed.
    suffixes = ["", " \n", ",{}", ",null", "] oops", ',{"end_mark":""}]', "}", ","]
    pulls = with_row_numbers(
        [
            (
                START,
                "Alpha",
                make_weather_payload({"2025-03-31": [make_payload_hour(0)]}) + suffix,
            )
            for suffix in suffixes
        ]
    )
    assert_same_rows(
        weather.flatten_pulls(table(spark, pulls, weather.PULL_SCHEMA)).select(
            "pull_id"
        ),
        [(1,), (2,)],
    )


def test_forward_fill_is_per_city_and_limited_to_twelve_hours_for_temperature(spark):
    readings = [("a", 0, 7.0), ("a", 6, None), ("a", 14, None), ("b", 15, None)]
    rows = [
        {
            "city": city,
            "local_hour": START + timedelta(hours=hour),
            "temp": value,
            "visibility": value,
            "dew": value,
        }
        for city, hour, value in readings
    ]
    hourly_df = weather.build_city_hours(table(spark, rows, weather.WEATHER_SCHEMA))
    first_hour = hourly_df.agg(F.min("hour_no")).first()[0]
    expected = [
        ("a", offset, 7.0 if offset <= 12 else None, 7.0, None if offset else 7.0)
        for offset in range(15)
    ]
    actual = hourly_df.select(
        "city", col("hour_no") - first_hour, "temp", "visibility", "dew"
    )
    assert_same_rows(actual, [*expected, ("b", 15, None, None, None)])


def test_city_to_region_fan_out_is_spread_across_partitions(spark):
    hours = spark.range(800, numPartitions=1).toDF("hour_no")
    cities = hours.withColumns(
        dict.fromkeys(("city", "preciptype", "conditions"), lit("Alpha"))
    ).checkpoint()
    regions = table(
        spark,
        [(region, "Alpha") for region in range(40)],
        "region_id bigint, city string",
    )
    joined_df = weather.region_weather(
        cities, regions, table(spark, [], "field string, value string, code int")
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 800 * 40 and len(sizes) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_summary_statistics_match_pandas_for_every_measure(spark, sample):
    readings = pd.read_parquet(f"{sample}/weather_history.parquet").query(
        "-40 <= hour_temp <= 50"
    )
    summary = to_records(weather.weather_column_summary(spark, sample))
    assert len(summary) == 12
    for row in summary:
        values = readings[f"hour_{row['measure']}"].dropna()
        assert row["value_count"] == len(values)
        assert [row["mean"], row["std"]] == pytest.approx([values.mean(), values.std()])
        assert_quartiles(row, values, 0.001)
