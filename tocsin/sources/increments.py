"""Incremental loading: detect unprocessed source files and new keys at a cost that scales with the new data.

Each table tracks these in two narrow metadata tables: a file ledger and an index of key digests. Each consists of a few
directories (*segments*) listed in the manifest notes, so both are updated in the same commit as the table's rows.
"""

from collections.abc import Callable, Iterator
from datetime import UTC
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    unhex,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from tocsin.sources import store

FILE_KEY = ["path", "length", "modified"]
LEDGER_SCHEMA = "path string, length bigint, modified bigint, load_no int"
INDEX_SCHEMA = "digest binary, period date"

# Bloom filter size in 64-bit words. Each key sets a few bits within a single word.
BLOOM_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 5


# Segments


def read_segments(
    spark: SparkSession, table: str, segments: list, schema: str
) -> DataFrame:
    if not segments:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(
        *[f"{table}/{segment_dir}" for segment_dir, _ in segments]
    )


def append_segment(
    df: DataFrame,
    row_count: int,
    table: str,
    segments: list,
    transform: Callable[[DataFrame], DataFrame],
) -> list:
    """Append a segment of about ``row_count`` rows and return the updated list of [directory, row count] pairs.

    Recent segments are compacted into the new one until the preceding segment is more than twice its size. This keeps
    the segment count and write amplification logarithmic in the total row count. ``transform`` runs before the write.
    """
    retained = list(segments)
    while retained and retained[-1][1] <= 2 * row_count:
        row_count += retained.pop()[1]
    segment_dir = f"segments/{uuid4().hex}"
    merged = read_segments(
        df.sparkSession, table, segments[len(retained) :], df.schema.toDDL()
    ).unionByName(df)
    transform(merged).write.parquet(f"{table}/{segment_dir}")
    return [*retained, [segment_dir, row_count]]


# Ledger of loaded files


def split_backlog(
    df: DataFrame, arrival_col: str, high_water_mark: str | None, count: int
) -> Iterator[tuple[DataFrame, str | None]]:
    """Yield rows after ``high_water_mark`` in up to ``count`` batches, each with its upper bound (None for the last)."""
    arrival = col(arrival_col)
    arrival_type = df.schema[arrival_col].dataType
    if high_water_mark is not None:
        df = df.filter(arrival > lit(high_water_mark).cast(arrival_type))
    min_arrival, max_arrival = (
        df.agg(F.min(arrival), F.max(arrival)).first() if count > 1 else (None, None)
    )
    if min_arrival != max_arrival:
        if arrival_type == TimestampType():
            min_arrival, max_arrival = min_arrival.astimezone(
                UTC
            ), max_arrival.astimezone(UTC)
        for upper_bound in sorted(
            {
                min_arrival + (max_arrival - min_arrival) * step // count
                for step in range(1, count)
            }
        ):
            in_batch = arrival <= lit(str(upper_bound)).cast(arrival_type)
            yield df.filter(in_batch), str(upper_bound)
            df = df.filter(~in_batch)
    yield df, None


def iter_pending_increments(
    spark: SparkSession, source_path: str, arrival_col: str, table: str, count: int
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield batches from unprocessed Parquet files in ``source_path``, each with the manifest notes to commit.

    Files are identified by path, size and modification time. The listing is anti-joined with the ledger, so only new
    files are collected and opened. Loaded files can safely be expired, and new files are loaded however old their rows
    are. The backlog is split into up to ``count`` batches by ``arrival_col``, a timestamp or sequence number. An
    interrupted load resumes from its high-water mark.
    """
    notes = store.read_manifest(spark, table)["notes"]
    segments = notes.get("ledger", [])
    load_no = notes.get("load_no", 0)
    ledger = read_segments(spark, table, segments, LEDGER_SCHEMA)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_path)
        .select("path", "length", unix_millis("modificationTime").alias("modified"))
    )

    def collect_paths(files: DataFrame) -> list[str]:
        return sorted(file.path for file in files.select("path").collect())

    if notes.get("high_water") is not None:
        if resume_paths := collect_paths(
            listing.join(
                ledger.filter(col("load_no") == load_no), FILE_KEY, "left_semi"
            )
        ):
            for batch, high_water_mark in split_backlog(
                spark.read.parquet(*resume_paths),
                arrival_col,
                notes["high_water"],
                count,
            ):
                yield batch, {"high_water": high_water_mark}

    def drop_expired_entries(entries: DataFrame) -> DataFrame:
        return (
            entries.join(listing, FILE_KEY, "left_semi").hint("rebalance")
            if segments
            else entries
        )

    new_files = listing.join(ledger, FILE_KEY, "left_anti").withColumn(
        "load_no", lit(load_no + 1)
    )
    if new_paths := collect_paths(new_files):
        progress = {
            "ledger": append_segment(
                new_files, len(new_paths), table, segments, drop_expired_entries
            ),
            "load_no": load_no + 1,
        }
        for batch, high_water_mark in split_backlog(
            spark.read.parquet(*new_paths), arrival_col, None, count
        ):
            yield batch, progress | {"high_water": high_water_mark}


# Index of stored keys


def sha256_digest(key: Column) -> Column:
    """Hash a string key of any length to a 32-byte SHA-256 digest."""
    return unhex(sha2(key, 256)).alias("digest")


def apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Return ``probe_df`` rows whose ``digest`` may be in ``build_df``, without shuffling ``probe_df``.

    The filter is broadcast as a table of its nonzero words, so it has no more rows than ``build_df`` and at most
    BLOOM_FILTER_WORDS. The false positive rate is about 1% at ten million build-side keys.
    """
    hashed = xxhash64("digest")
    one = lit(1).cast("long")
    word_idx = (
        shiftrightunsigned(hashed, 6 * BITS_PER_KEY) % BLOOM_FILTER_WORDS
    ).alias("word")
    bit_positions = [
        shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_filter = build_df.groupBy(word_idx).agg(bit_or(mask).alias("bits"))
    candidates = (
        probe_df.select("*", word_idx)
        .join(broadcast(bloom_filter), "word")
        .filter(mask.bitwiseAND(col("bits")) == mask)
    )
    return candidates.select(probe_df.columns)


def exclude_known_keys(
    df: DataFrame, key: Column, known_digests: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose hashed ``key`` is in ``known_digests``. Only known digests passing a Bloom filter are shuffled.

    If ``df`` is expensive to compute, pass a cheaper DataFrame containing all its keys as ``among`` to build the filter.
    """
    candidates = apply_bloom_filter(
        known_digests, (df if among is None else among).select(sha256_digest(key))
    )
    return (
        df.select("*", sha256_digest(key))
        .join(candidates.select("digest").distinct(), "digest", "anti")
        .drop("digest")
    )


class DigestIndex:
    """Index of key digests for the current version of a table partitioned by ``period``.

    If the table has rows but no index, the index is backfilled and committed with the next batch.
    """

    def __init__(self, spark: SparkSession, table: str, schema: str, key: Column):
        manifest = store.read_manifest(spark, table)
        self.table = table
        self.key = key
        self.segments = manifest["notes"].get("index", [])
        if manifest["partitions"] and not self.segments:
            stored = store.read_current(spark, table, schema)
            self.segments = self.notes_with(stored, stored.count())["index"]
        self.entries = read_segments(spark, table, self.segments, INDEX_SCHEMA)

    def notes_with(self, new_rows: DataFrame, row_count: int) -> dict:
        """Index about ``row_count`` new rows and return the manifest notes to commit with them."""
        entries = new_rows.select(sha256_digest(self.key), "period").distinct()

        def cluster_by_period(df: DataFrame) -> DataFrame:
            # Clustering lets readers skip irrelevant periods using Parquet min/max statistics.
            return df.hint("rebalance", "period").sortWithinPartitions("period")

        return {
            "index": (
                append_segment(
                    entries, row_count, self.table, self.segments, cluster_by_period
                )
                if row_count
                else self.segments
            )
        }
