"""Hourly weather jobs: export cleaning, forecast flattening, store updates, the region-hour grid and profiling.

The export is shuffled once into blocks of complete cities, which are then deduplicated and forward-filled. The data
may be heavily skewed toward one city, so skewed cities are first deduplicated by aggregating to one row per hour.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    max_by,
    md5,
    month,
    nanvl,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    stddev_samp,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    trunc,
    when,
)

from tocsin.functions import clock
from tocsin.operators.series import (
    BATCH_ROWS,
    partition_into_blocks,
    is_not_null,
    forward_fill_indices,
    flat_map_blocks,
    find_run_boundaries,
    take_or_null,
)
from tocsin.operators.statistics import (
    density_grid,
    exact_quantiles,
    hexbin_grid,
    histogram,
    with_row_number,
)
from tocsin.sources import store
from tocsin.sources.increments import iter_pending_increments

log = logging.getLogger(__name__)

# Pickle the block functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 14 hourly measurements. In the export, each column is prefixed with ``hour_``.
NUMERIC_COLUMNS = [
    "temp",
    "feelslike",
    "humidity",
    "dew",
    "precip",
    "precipprob",
    "windspeed",
    "winddir",
    "pressure",
    "visibility",
    "cloudcover",
    "uvindex",
]
CATEGORICAL_COLUMNS = ["preciptype", "conditions"]
MEASUREMENT_COLUMNS = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
WEATHER_FEATURES = [*NUMERIC_COLUMNS, "preciptype_code", "conditions_code"]

NUMERIC_FIELDS = ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)
EXPORT_SCHEMA = """
    line_no bigint, city_address string, city_latitude double, city_longitude double, day_datetime string,
    hour_datetime string, hour_temp double, hour_feelslike double, hour_humidity double, hour_dew double,
    hour_precip double, hour_precipprob double, hour_preciptype string, hour_windspeed double, hour_winddir double,
    hour_pressure double, hour_visibility double, hour_cloudcover double, hour_uvindex double, hour_conditions string
"""
PULL_SCHEMA = (
    "pull_id bigint, fetched_at timestamp_ntz, city_address string, payload string"
)
HOUR_SCHEMA = f"struct<datetime string, {NUMERIC_FIELDS}, preciptype array<string>, conditions string>"
PAYLOAD_SCHEMA = f"struct<days array<struct<datetime string, hours array<{HOUR_SCHEMA}>>>, end_mark string>"
WEATHER_SCHEMA = f"""
    city string, local_hour timestamp_ntz, {NUMERIC_FIELDS}, preciptype string, conditions string,
    fetched_at timestamp_ntz, pull_id bigint, hour_no int, period date
"""
CATEGORICAL_FIELDS = "preciptype string, conditions string"
CLEAN_SCHEMA = (
    f"city string, local_hour timestamp_ntz, {NUMERIC_FIELDS}, {CATEGORICAL_FIELDS}"
)
READING_SCHEMA = f"{CLEAN_SCHEMA}, pull_id bigint"
CITY_HOUR_SCHEMA = (
    f"city string, hour_no bigint, {NUMERIC_FIELDS}, {CATEGORICAL_FIELDS}"
)

# Standard CSV quoting without whitespace trimming. Setting charToEscapeQuoteEscaping stops it defaulting to NUL.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. A nullValue that never occurs in the data preserves quoted empty strings.
CSV_READ_OPTIONS = CSV_DIALECT | {"multiLine": True, "nullValue": "\uffff"}

DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Degrees Celsius; values outside this range are sensor faults.
TEMPERATURE_RANGE = (-40, 50)
# Defaults for missing categorical values.
NO_PRECIPITATION = "None"
UNKNOWN_CONDITIONS = "unknown"
UNKNOWN_CODE = -1
# Sort key for deduplicating pulled rows of the same hour; the highest is the latest.
PULL_ORDER = ["fetched_at", "pull_id", "hour_no"]
TEMPERATURE_FORWARD_FILL_HOURS = 12
# A city with more export rows than this (over 50 years of hours) is deduplicated before being shuffled to one task.
CITY_SKEW_ROW_THRESHOLD = 500_000
MAX_BROADCAST_CITIES = 1_000_000
REGIONS_PER_CITY_THRESHOLD = 16
CITY_SALT_BUCKETS = 256
WARM_TEMPERATURE_THRESHOLD = 10


def parse_wall_time(day: Column, time: Column) -> Column:
    """Parse a date like '2024-03-05' and a time like '07:00:00' into a local timestamp, or null if invalid.

    Spark's cast is lenient and accepts values such as '2024-3-5', so the format is validated first.
    """
    text = concat(day, lit("T"), time)
    return when(text.rlike(rf"\A{DAY_PATTERN}T\d\d:\d\d:[0-5]\d\z"), text).try_cast(
        "timestamp_ntz"
    )


# History export


def extract_city(address_col: str) -> Column:
    return trim(substring_index(address_col, ",", 1))


def filter_valid_readings(history: DataFrame) -> DataFrame:
    """Return export rows with a ``city``, a ``local_hour`` and an in-range temperature, keeping duplicates."""
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    if 2 * history.rdd.getNumPartitions() <= parallelism:
        history = history.repartition(parallelism, "line_no")

    key = struct(
        extract_city("city_address").alias("city"),
        parse_wall_time(col("day_datetime"), col("hour_datetime")).alias("local_hour"),
    )
    measurements = [
        *[nanvl(f"hour_{name}", lit(None)).alias(name) for name in NUMERIC_COLUMNS],
        coalesce("hour_preciptype", lit(NO_PRECIPITATION)).alias("preciptype"),
        coalesce("hour_conditions", lit(UNKNOWN_CONDITIONS)).alias("conditions"),
    ]
    # Wrap the key in a generator so it is parsed once; a plain column would be re-evaluated in the filter.
    return (
        history.filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .select(inline(array(key)), "line_no", *measurements)
        .filter((col("city") != "") & col("local_hour").isNotNull())
    )


def get_latest_readings(history: DataFrame) -> DataFrame:
    """Return the latest valid reading per city and hour, with the row count before deduplication in ``copies``."""
    return (
        filter_valid_readings(history)
        .groupBy("local_hour", "city")
        .agg(
            max_by(struct(*MEASUREMENT_COLUMNS), "line_no").alias("reading"),
            F.count("*").alias("copies"),
        )
        .select("city", "local_hour", "reading.*", "copies")
    )


def local_to_epoch_hour(local_hour: Column) -> Column:
    """Convert a local timestamp to an epoch hour; null if it is not on the hour or is ambiguous at the end of DST."""
    wall_hour = clock.timestamp_ntz_to_wall_hour(local_hour)
    return when(
        clock.wall_hour_to_timestamp_ntz(wall_hour) == local_hour,
        clock.wall_to_epoch_hour(wall_hour),
    )


def without_repeats(readings: pa.Table) -> pa.Table:
    """Sort and deduplicate by city and hour, summing ``copies``. The last export row precedes any pulled row."""
    key_cols = ["city", "local_hour", "is_pulled"]
    readings = readings.sort_by(
        [(name, "ascending") for name in [*key_cols, "line_no"]]
    )
    is_first, is_last = find_run_boundaries(readings, key_cols)
    copies = np.add.reduceat(readings["copies"].to_numpy(), np.flatnonzero(is_first))
    return (
        readings.drop_columns(["line_no", "copies"])
        .filter(is_last)
        .append_column("copies", [copies])
    )


def build_reading_blocks(
    history: DataFrame, forecasts: DataFrame | None = None, placed: bool = False
) -> DataFrame:
    """Union valid readings with forecasts from ``newest_per_hour`` into deduplicated blocks of complete cities.

    If ``placed`` is true, add each row's epoch hour as ``stored_hour``.
    """
    city = extract_city("city_address")
    city_counts = history.groupBy(city.alias("city")).count()
    is_skewed = col("count") > CITY_SKEW_ROW_THRESHOLD
    # Collects at most one city name per CITY_SKEW_ROW_THRESHOLD rows.
    row_count, skewed_cities = city_counts.agg(
        F.sum("count"), collect_list(when(is_skewed, col("city")))
    ).first()
    readings = filter_valid_readings(
        history.filter(~city.isin(skewed_cities))
    ).withColumn("copies", lit(1).cast("long"))
    if skewed_cities:
        readings = readings.unionByName(
            get_latest_readings(history.filter(city.isin(skewed_cities))),
            allowMissingColumns=True,
        )

    readings = readings.withColumns(
        {"is_pulled": lit(False), "pull_id": lit(None).cast("long")}
    )
    row_count = row_count or 0
    if forecasts is not None:
        forecasts = store.checkpoint_to_parquet(
            forecasts.select("city", "local_hour", *MEASUREMENT_COLUMNS, "pull_id")
        )
        flagged = forecasts.withColumns({"is_pulled": lit(True), "copies": lit(1)})
        readings = readings.unionByName(flagged, allowMissingColumns=True)
        row_count = row_count + forecasts.count()
    if placed:
        readings = readings.withColumn(
            "stored_hour", local_to_epoch_hour(col("local_hour"))
        )
    return partition_into_blocks(readings, "city", row_count, without_repeats)


def merge_readings_by_city(
    history: DataFrame,
    forecasts: DataFrame | None = None,
    change: Callable[[pa.Table], Iterable[pa.Table]] = lambda block: [block],
    schema: str = READING_SCHEMA,
) -> DataFrame:
    """Union the latest readings with forecasts from ``newest_per_hour`` and apply ``change`` to each block."""
    return flat_map_blocks(build_reading_blocks(history, forecasts), change, schema)


def current_weather(readings: pa.Table) -> Iterator[pa.Table]:
    """Yield the rows a fully loaded store would contain for one block from ``build_reading_blocks``.

    Numeric nulls in export rows are forward-filled per city. Pulled rows are neither filled nor used as fill values,
    and they replace the export row for the same hour.
    """
    is_pulled = readings["is_pulled"].to_numpy()
    is_first = find_run_boundaries(readings, ["city"])[0]
    latest_idx = np.flatnonzero(
        find_run_boundaries(readings, ["city", "local_hour"])[1]
    )
    current = readings.drop_columns(NUMERIC_COLUMNS).take(latest_idx)
    for name in NUMERIC_COLUMNS:
        fill_idx = forward_fill_indices(
            is_not_null(readings[name]) & ~is_pulled, is_first
        )
        current = current.append_column(
            name,
            take_or_null(
                readings[name],
                np.where(is_pulled[latest_idx], latest_idx, fill_idx[latest_idx]),
            ),
        )
    yield current


def exported_categories(readings: pa.Table) -> Iterator[pa.Table]:
    """Yield the distinct category combinations of the export rows in one block from ``build_reading_blocks``."""
    categories = readings.select(CATEGORICAL_COLUMNS).filter(
        ~readings["is_pulled"].to_numpy()
    )
    yield categories.group_by(CATEGORICAL_COLUMNS, use_threads=False).aggregate([])


def clean_weather_export(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Deduplicate a CSV export by city and hour, forward-fill nulls and write CSV. Missing hours are not added."""
    store.ensure_checkpoint_dir(spark)
    export = (
        spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(export_path)
    )
    # The export is scanned twice, so checkpoint it to Parquet to parse the CSV only once.
    blocks = build_reading_blocks(store.checkpoint_to_parquet(export)).checkpoint()
    counts = flat_map_blocks(blocks, lambda block: [block], "copies bigint")
    log.info(
        "Weather history: %d repeated city hours dropped.",
        counts.agg(F.sum(counts.copies - 1)).first()[0] or 0,
    )

    cleaned = flat_map_blocks(blocks, current_weather, CLEAN_SCHEMA)
    cleaned.write.options(**CSV_DIALECT).csv(output_path)
    return (
        spark.read.schema(cleaned.schema).options(**CSV_READ_OPTIONS).csv(output_path)
    )


def weather_history_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the weather history as a compressed CSV export, then build the cleaned weather dataset from it."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    history = spark.read.schema(EXPORT_SCHEMA).parquet(
        f"{data_dir}/weather_history.parquet"
    )
    # Multiline CSV files are not splittable, so cap the number of records per file.
    writer = history.write.options(
        **CSV_DIALECT, maxRecordsPerFile=100_000, compression="lz4"
    )
    writer.csv(f"{output_dir}/weather_export")
    return clean_weather_export(
        spark, f"{output_dir}/weather_export", f"{output_dir}/clean_weather"
    )


# Forecast pulls


def flatten_pulls(pulls: DataFrame) -> DataFrame:
    """Flatten payloads to one typed row per hour with a valid timestamp; ``hour_no`` is its position in the payload.

    Payloads that are null, truncated or not exactly one JSON value produce no rows. Supports streaming input.
    """
    # Spark ignores trailing content after a JSON value. To detect it, wrap the payload in an array with a sentinel it
    # cannot contain (its own hash). The payload is one complete value only if the sentinel is the second element.
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    digest = md5("payload")
    wrapped_json = concat(
        lit("["), "payload", lit(',{"end_mark":"'), digest, lit('"}]')
    )
    parsed = pulls.withColumn(
        "answers", from_json(wrapped_json, f"array<{PAYLOAD_SCHEMA}>", strict_options)
    )
    hours_per_day = transform(
        when(get("answers", 1).end_mark == digest, get("answers", 0).days),
        lambda day: transform(
            day.hours,
            lambda hour: struct(day.datetime.alias("day"), hour.alias("hour")),
        ),
    )

    # Format arrays as in the history export, e.g. ['rain', 'snow'], so both sources get the same category codes.
    quoted = transform(
        "entry.hour.preciptype", lambda value: concat(lit("'"), value, lit("'"))
    )
    preciptype = concat(lit("["), array_join(quoted, ", ", NO_PRECIPITATION), lit("]"))
    return (
        parsed.select(
            "*",
            posexplode(flatten(array_compact(hours_per_day))).alias("hour_no", "entry"),
        )
        .select(
            "pull_id",
            "hour_no",
            "fetched_at",
            substring_index("city_address", ",", 1).alias("city"),
            parse_wall_time(col("entry.day"), col("entry.hour.datetime")).alias(
                "local_hour"
            ),
            *[f"entry.hour.{name}" for name in NUMERIC_COLUMNS],
            coalesce(preciptype, lit(NO_PRECIPITATION)).alias("preciptype"),
            "entry.hour.conditions",
        )
        .filter(col("local_hour").isNotNull())
    )


def weather_pull_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten JSON API responses into typed rows per city and hour, and record pulls that produced no rows."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    pulls = spark.read.parquet(f"{data_dir}/weather_pulls.parquet")
    flatten_pulls(pulls).write.parquet(f"{output_dir}/pulled_hours")
    forecasts = spark.read.parquet(f"{output_dir}/pulled_hours")

    empty_pulls = pulls.drop("payload").join(
        forecasts.select("pull_id").distinct(), "pull_id", "left_anti"
    )
    empty_pulls.write.json(f"{output_dir}/fruitless_pulls")
    log.info(
        "Weather pulls: %d gave no rows; they are listed in %s/fruitless_pulls.",
        empty_pulls.count(),
        output_dir,
    )
    return forecasts


def newest_per_hour(rows: DataFrame) -> DataFrame:
    """Return the latest row per city and hour. Pulls override history rows, whose null pull columns sort first."""
    return (
        rows.groupBy("local_hour", "city")
        .agg(
            max_by(
                struct(*MEASUREMENT_COLUMNS, *PULL_ORDER), struct(*PULL_ORDER)
            ).alias("newest")
        )
        .select(
            "city",
            "local_hour",
            "newest.*",
            trunc(col("local_hour").cast("date"), "week").alias("period"),
        )
    )


def weather_store_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Seed the weather store from the cleaned history, then upsert unprocessed pulls.

    Upserts are merge-on-read: pulled rows are appended, and readers apply ``newest_per_hour`` to the affected weeks.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    pulls_path = f"{data_dir}/weather_pulls.parquet"

    table = f"{store_dir}/weather"
    initial_manifest = store.read_manifest(spark, table)
    week = trunc(col("local_hour").cast("date"), "week")
    if not initial_manifest["notes"].get("seeded"):
        seed = merge_readings_by_city(
            history, change=current_weather, schema=CLEAN_SCHEMA
        ).withColumn("period", week)
        with store.new_version(spark, table, notes={"seeded": True}) as version_dir:
            seed.hint("rebalance", "period").write.partitionBy("period").parquet(
                version_dir
            )

    for new_pulls, progress in iter_pending_increments(
        spark, pulls_path, "fetched_at", table, increments
    ):
        forecasts = flatten_pulls(new_pulls).withColumn("period", week)
        store.append(forecasts, table, WEATHER_SCHEMA, progress, merge=newest_per_hour)

    if store.read_manifest(spark, table) == initial_manifest:
        log.info("The weather store is up to date.")
    source = when(col("pull_id").isNull(), "history").otherwise("pull").alias("source")
    stored = store.read_current(spark, table, WEATHER_SCHEMA, merge=newest_per_hour)
    return stored.select("city", "local_hour", *MEASUREMENT_COLUMNS, source)


# Grid of regions and epoch hours


def every_hour(stored: pa.Table) -> Iterator[pa.Table]:
    """Resample a block as in ``build_city_hours``. Rows must be sorted by city and time and have ``stored_hour``.

    Gaps are expanded in batches so that an outlier timestamp, e.g. in the year 9999, cannot allocate a huge array.
    """
    # DST: drop the ambiguous autumn hour. The nonexistent spring hour shifts forward unless that hour already has a row.
    stored = stored.filter(is_not_null(stored["stored_hour"]))
    hours, (is_first, is_last) = stored["stored_hour"].to_numpy(), find_run_boundaries(
        stored, ["city"]
    )
    run_lengths = np.where(is_last, 1, np.roll(hours, -1) - hours).clip(min=0)
    fill_indices = {
        name: forward_fill_indices(
            is_not_null(stored[name]) & (run_lengths > 0), is_first
        )
        for name in ("temp", "visibility", "uvindex")
    }

    run_ends = run_lengths.cumsum()
    row_count = run_lengths.sum()
    for batch_start in range(0, row_count, BATCH_ROWS):
        output_idx = np.arange(batch_start, min(batch_start + BATCH_ROWS, row_count))
        source_idx = np.searchsorted(run_ends, output_idx, side="right")
        offsets = output_idx - run_ends[source_idx] + run_lengths[source_idx]
        output_hours = hours[source_idx] + offsets
        observed_idx = np.where(offsets == 0, source_idx, -1)
        take_indices = {
            name: (
                fill_indices[name][source_idx] if name in fill_indices else observed_idx
            )
            for name in MEASUREMENT_COLUMNS
        }
        take_indices["temp"][
            output_hours - hours[take_indices["temp"]] > TEMPERATURE_FORWARD_FILL_HOURS
        ] = -1
        values = {
            name: take_or_null(stored[name], indices)
            for name, indices in take_indices.items()
        }
        values["preciptype"] = values["preciptype"].fill_null(NO_PRECIPITATION)
        yield pa.table(
            {"city": stored["city"].take(source_idx), "hour_no": output_hours} | values
        )


def build_city_hours(weather: DataFrame) -> DataFrame:
    """Resample each ``city`` to one row per epoch hour (``hour_no``), from its first on-the-hour reading to its last.

    Visibility and UV index are forward-filled without limit, and temperature for up to 12 hours.
    """
    readings = weather.select(
        "city",
        "local_hour",
        local_to_epoch_hour(col("local_hour")).alias("stored_hour"),
        *MEASUREMENT_COLUMNS,
    )
    sort_keys = [("city", "ascending"), ("local_hour", "ascending")]
    blocks = partition_into_blocks(
        readings, "city", weather.count(), lambda block: block.sort_by(sort_keys)
    )
    return flat_map_blocks(blocks, every_hour, CITY_HOUR_SCHEMA)


def read_recent_city_hours(spark: SparkSession, table: str, start: int) -> DataFrame:
    """Return ``build_city_hours`` rows from epoch hour ``start`` onward, scanning only as much of the store as needed.

    A forward-filled value can be arbitrarily old, so cities that still have nulls are re-read with a longer lookback
    until a value is found or the store has no older data.
    """
    first_week = min(store.read_manifest(spark, table)["partitions"], default="9999")
    lookback_hours = 4 * clock.HOURS_PER_DAY
    pending_cities = None
    resolved_dfs = []
    while True:
        since = clock.wall_datetime(start - lookback_hours)
        stored = store.read_range(
            spark, table, WEATHER_SCHEMA, "local_hour", since, merge=newest_per_hour
        )
        if pending_cities is not None:
            stored = stored.join(pending_cities, "city", "left_semi")
        city_hours = (
            build_city_hours(stored).filter(col("hour_no") >= start).checkpoint()
        )
        pending_cities = (
            city_hours.filter(col("visibility").isNull() | col("uvindex").isNull())
            .select("city")
            .distinct()
        )
        if since.isoformat() < first_week or not (
            pending_count := pending_cities.count()
        ):
            return reduce(DataFrame.unionByName, resolved_dfs, city_hours)
        # Broadcast to avoid shuffling the older rows of every city just to select a few cities.
        if pending_count <= MAX_BROADCAST_CITIES:
            pending_cities = broadcast(pending_cities)
        resolved_dfs.append(city_hours.join(pending_cities, "city", "left_anti"))
        lookback_hours *= 8


def fit_category_codes(categories: DataFrame, table: str) -> None:
    """Save a zero-based ordinal ``code`` for each ``value`` of each categorical ``field``, in code point order."""
    values = categories.unpivot([], CATEGORICAL_COLUMNS, "field", "value").distinct()
    codes = with_row_number(values, ["value"], by=["field"]).select(
        "field", "value", (col("place") - 1).cast("int").alias("code")
    )
    with store.new_version(categories.sparkSession, table) as version_dir:
        codes.write.parquet(version_dir)


def fit_export_category_codes(history: DataFrame, table: str) -> None:
    """Fit category codes on the export's latest readings. Temperature is the only numeric measurement read."""
    pruned = history.withColumns(
        {f"hour_{name}": lit(0.0) for name in NUMERIC_COLUMNS if name != "temp"}
    )
    fit_category_codes(
        merge_readings_by_city(
            pruned, change=exported_categories, schema=CATEGORICAL_FIELDS
        ),
        table,
    )


def region_weather(
    city_hours: DataFrame, regions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Encode the categorical columns of the ``build_city_hours`` output and join it to regions on city."""
    for name in CATEGORICAL_COLUMNS:
        lookup = (
            codes.filter(col("field") == name)
            .select("value", "code")
            .toDF(name, f"{name}_code")
        )
        city_hours = city_hours.join(lookup, name, "left").fillna(
            {f"{name}_code": UNKNOWN_CODE}
        )

    region_cities = regions.select("region_id", "city")
    if (
        regions.groupBy("city")
        .count()
        .filter(col("count") > REGIONS_PER_CITY_THRESHOLD)
        .isEmpty()
    ):
        return city_hours.join(region_cities, "city").drop("city")

    # Each city's rows are in one partition. When many regions share a city, salt the join key to spread the fan-out.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_regions = region_cities.withColumn(
        "salt", explode(sequence(lit(0), lit(CITY_SALT_BUCKETS - 1)))
    )
    return (
        city_hours.withColumn(
            "salt", pmod("hour_no", lit(CITY_SALT_BUCKETS)).cast("int")
        )
        .repartition(num_partitions, "city", "salt")
        .join(salted_regions.hint("merge"), ["city", "salt"])
        .drop("city", "salt")
    )


def build_region_weather(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Build the full ``region_weather`` from the raw tables. Use saved category codes, fitting them if none exist."""
    store.ensure_checkpoint_dir(spark)
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    pulls = spark.read.parquet(f"{data_dir}/weather_pulls.parquet")
    regions = spark.read.parquet(f"{data_dir}/regions.parquet")

    blocks = build_reading_blocks(
        history, newest_per_hour(flatten_pulls(pulls)), placed=True
    ).checkpoint()
    if not store.read_manifest(spark, f"{store_dir}/category_codes")["version"]:
        fit_category_codes(
            flat_map_blocks(blocks, exported_categories, CATEGORICAL_FIELDS),
            f"{store_dir}/category_codes",
        )
    # Checkpoint to Parquet so downstream jobs benefit from column pruning and predicate pushdown.
    city_hours = store.checkpoint_to_parquet(
        flat_map_blocks(
            blocks, lambda block: every_hour(*current_weather(block)), CITY_HOUR_SCHEMA
        )
    )
    codes = spark.read.parquet(
        store.get_current_folder(spark, f"{store_dir}/category_codes")
    )
    return region_weather(city_hours, regions, codes)


def weather_hour_grid(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the weather grid by region and UTC hour, forward-filling short gaps and encoding categorical columns."""
    weather = build_region_weather(
        spark, data_dir, store_dir or store.create_scratch_dir(spark)
    )
    utc_hour = clock.epoch_hour_to_timestamp(col("hour_no")).alias("utc_hour")
    return weather.select(
        "region_id",
        utc_hour,
        *MEASUREMENT_COLUMNS,
        "preciptype_code",
        "conditions_code",
    )


# Data profiling. These jobs run on the raw export, so duplicate hours are counted.


def weather_column_summary(
    spark: SparkSession, data_dir: str, accuracy: int = 2500
) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles over each numeric measurement's finite values.

    Runs in a single pass and shuffles only sketches; the relative rank error of a quartile is at most 1 / ``accuracy``.
    """
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    if history.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        history = history.repartition(spark.sparkContext.defaultParallelism, "line_no")
    finite_values = history.filter(col("hour_temp").between(*TEMPERATURE_RANGE)).select(
        *[
            when(F.abs(f"hour_{name}") < float("inf"), col(f"hour_{name}")).alias(name)
            for name in NUMERIC_COLUMNS
        ]
    )
    summaries = []
    for name in NUMERIC_COLUMNS:
        quartiles = percentile_approx(name, [0.25, 0.5, 0.75], accuracy)
        summaries.append(
            struct(
                lit(name).alias("measure"),
                F.count(name).alias("value_count"),
                avg(name).alias("mean"),
                stddev_samp(name).alias("std"),
                F.min(name).alias("min_value"),
                quartiles[0].alias("q25"),
                quartiles[1].alias("q50"),
                quartiles[2].alias("q75"),
                F.max(name).alias("max_value"),
            )
        )
    return finite_values.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def weather_quality_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export per city: time range, duplicates, outliers and null counts."""
    city = coalesce(trim(substring_index("city_address", ",", 1)), lit(""))
    readings = spark.read.parquet(f"{data_dir}/weather_history.parquet").withColumn(
        "city", city
    )

    row_count = col("count")
    is_invalid_time = col("local_hour").isNull()
    time_stats = (
        readings.groupBy(
            "city",
            parse_wall_time(col("day_datetime"), col("hour_datetime")).alias(
                "local_hour"
            ),
        )
        .count()
        .groupBy("city")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_invalid_time, row_count).otherwise(0)).alias("bad_time_rows"),
            F.min("local_hour").alias("first_hour"),
            F.max("local_hour").alias("last_hour"),
            F.sum(when(is_invalid_time, 0).otherwise(row_count - 1)).alias(
                "duplicate_rows"
            ),
        )
    )
    quality_stats = readings.groupBy("city").agg(
        count_if(~col("hour_temp").between(*TEMPERATURE_RANGE)).alias("outlier_rows"),
        *[
            count_if(col(f"hour_{name}").isNull()).alias(f"null_{name}")
            for name in MEASUREMENT_COLUMNS
        ],
    )
    return time_stats.join(quality_stats, "city")


def weather_temperature_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median temperature by day, year-month and calendar month."""
    store.ensure_checkpoint_dir(spark)
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    day = col("day_datetime")
    periods = array(
        struct(lit("day").alias("grain"), day.alias("period")),
        struct(lit("year_month").alias("grain"), substring(day, 1, 7).alias("period")),
        struct(lit("month").alias("grain"), substring(day, 6, 2).alias("period")),
    )
    counts = (
        history.filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .filter(day.rlike(rf"\A{DAY_PATTERN}\z") & day.try_cast("date").isNotNull())
        .groupBy(day, col("hour_temp").alias("value"))
        .count()
        .select(inline(periods), "value", "count")
        .groupBy("grain", "period", "value")
        .agg(F.sum("count").alias("count"))
    )
    summary = exact_quantiles(counts, ["grain", "period"], {"median_temp": 0.5})
    return summary.select(
        "grain", "period", "row_count", col("mean").alias("mean_temp"), "median_temp"
    )


def weather_temperature_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute a histogram of hourly temperatures."""
    store.ensure_checkpoint_dir(spark)
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    counts = (
        history.filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .groupBy("hour_temp")
        .count()
    )
    scaled_histogram = histogram(
        counts, F.round(col("hour_temp") * 10), bins, weight="count"
    )
    return scaled_histogram.withColumns(
        {"bin_start": col("bin_start") / 10, "bin_end": col("bin_end") / 10}
    )


def weather_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's coordinates, mean temperature and an ``is_warm`` flag."""
    location_cols = ["city", "city_latitude", "city_longitude"]
    return (
        spark.read.parquet(f"{data_dir}/weather_history.parquet")
        .filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .withColumn("city", trim(substring_index("city_address", ",", 1)))
        .dropna(subset=location_cols)
        .groupBy(*location_cols)
        .agg(F.count("*").alias("row_count"), avg("hour_temp").alias("mean_temp"))
        .withColumn("is_warm", F.round("mean_temp", 9) > WARM_TEMPERATURE_THRESHOLD)
    )


def read_temp_and_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``temp`` and ``humidity`` from the export rows where both are in range."""
    return (
        spark.read.parquet(f"{data_dir}/weather_history.parquet")
        .select(col("hour_temp").alias("temp"), col("hour_humidity").alias("humidity"))
        .filter(
            col("temp").between(*TEMPERATURE_RANGE) & col("humidity").between(0, 100)
        )
    )


def weather_temp_humidity_density(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute a 2D histogram of hourly temperature and humidity."""
    store.ensure_checkpoint_dir(spark)
    return density_grid(
        read_temp_and_humidity(spark, data_dir), ["temp", "humidity"], bins
    )


def weather_temp_humidity_hexagons(
    spark: SparkSession, data_dir: str, columns: int = 40
) -> DataFrame:
    """Compute hexbin counts of hourly temperature and humidity, which show diagonal ridges better than square bins."""
    store.ensure_checkpoint_dir(spark)
    return hexbin_grid(
        read_temp_and_humidity(spark, data_dir), "temp", "humidity", columns
    )


def weather_condition_shares(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Compute the percentage of rows for the top ``count`` weather conditions, grouping the rest as "other"."""
    store.ensure_checkpoint_dir(spark)
    counts = (
        spark.read.parquet(f"{data_dir}/weather_history.parquet")
        .filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .groupBy(
            coalesce("hour_conditions", lit(UNKNOWN_CONDITIONS)).alias("conditions")
        )
        .agg(F.count("*").alias("row_count"))
        .checkpoint()
    )
    total = counts.agg(F.sum("row_count")).first()[0] or 0

    sort_keys = [desc("row_count"), asc("conditions")]
    top_conditions = (
        counts.orderBy(*sort_keys)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*sort_keys)))
        .select("place", lower("conditions").alias("label"), "row_count")
    )
    others = top_conditions.agg(
        lit(count + 1).alias("place"),
        lit("other").alias("label"),
        (total - coalesce(F.sum("row_count"), lit(0))).alias("row_count"),
    )
    return top_conditions.unionByName(others).withColumn(
        "percent", 100 * col("row_count") / max(total, 1)
    )


def weather_condition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows in each of six broad weather classes per calendar month."""
    history = spark.read.parquet(f"{data_dir}/weather_history.parquet")
    day = col("day_datetime")
    conditions = lower("hour_conditions")
    weather_class = (
        when(conditions.contains("rain") | conditions.contains("drizzle"), "rain")
        .when(conditions.contains("snow") | conditions.contains("ice"), "snow")
        .when(conditions.contains("clear"), "clear")
        .when(conditions.contains("partially cloudy"), "partially_cloudy")
        .when(conditions.contains("overcast"), "overcast")
        .otherwise("other")
    )
    percentages = [
        (
            100
            * F.sum(when(col("class") == name, col("count")).otherwise(0))
            / F.sum("count")
        ).alias(f"pct_{name}")
        for name in ("clear", "partially_cloudy", "overcast", "rain", "snow", "other")
    ]
    return (
        history.filter(col("hour_temp").between(*TEMPERATURE_RANGE))
        .filter(day.rlike(rf"\A{DAY_PATTERN}\z") & day.try_cast("date").isNotNull())
        .groupBy(month(day.try_cast("date")).alias("month"), "hour_conditions")
        .count()
        .withColumn("class", weather_class)
        .groupBy("month")
        .agg(F.sum("count").alias("row_count"), *percentages)
    )


JOBS = [
    weather_history_prepare,
    weather_pull_flatten,
    weather_store_update,
    weather_hour_grid,
    weather_column_summary,
    weather_quality_by_city,
    weather_temperature_calendar,
    weather_temperature_histogram,
    weather_city_map,
    weather_temp_humidity_density,
    weather_temp_humidity_hexagons,
    weather_condition_shares,
    weather_condition_by_month,
]
