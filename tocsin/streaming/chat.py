"""Streaming jobs for channel messages.

Duplicates of a message can arrive arbitrarily far apart, and a single message can have many duplicates. A streaming
``dropDuplicates`` would need unbounded state and would shuffle all duplicates of a message to one task. Jobs with
exactly-once guarantees therefore track seen messages in a table, and deduplicate each batch before comparing.
Spark may replay a batch after a failure, so every table records its last committed batch ID.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    sequence,
    sha2,
    trunc,
    unix_micros,
    when,
    window,
)

from tocsin.functions import clock
from tocsin.plans.chat import MESSAGE_KEY, POST_SCHEMA, clean_messages
from tocsin.sources import store
from tocsin.sources.increments import DigestIndex, exclude_known_keys
from tocsin.streaming import AVAILABLE_NOW_TRIGGER, FILES_PER_BATCH

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = "posted_at timestamp, text string, batch_id bigint, period date"
HOURLY_SCHEMA = (
    "utc_hour timestamp, messages_count bigint, has_threat_sum bigint, period date"
)
SLIDING_SCHEMA = "window_end timestamp, msg_count_last_3h bigint, msg_count_last_24h bigint, period date"
LATENESS_SCHEMA = "channel string, utc_hour timestamp, on_time_rows bigint, late_rows bigint, period date"
LATE_POST_SCHEMA = f"{POST_SCHEMA}, period date"

# An hourly window closes this long after it ends.
ALLOWED_LATENESS_HOURS = 1
# The watermarked job keeps one state row per message in a batch, so its batch size is capped in bytes.
BYTES_PER_BATCH = 1 << 30


def append_new_messages(posts_df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a batch's unseen messages to the messages table and return them.

    Deduplication uses the digest index, so stored text is not scanned. Replaying a batch is idempotent: it appends
    nothing and returns the same messages.
    """
    spark = posts_df.sparkSession
    hour = clock.hour_no(col("posted_at"))
    valid_df = (
        posts_df.select(*MESSAGE_KEY)
        .dropna()
        .withColumn("period", trunc(clock.hour_to_date(hour), "week"))
    )
    row_count, weeks = valid_df.agg(count("*"), collect_set("period")).first()

    if batch_id > store.read_manifest(spark, table)["notes"].get("batch_id", -1):
        index = DigestIndex(
            spark,
            table,
            MESSAGE_SCHEMA,
            concat_ws(" ", unix_micros("posted_at"), "text"),
        )
        known_keys_df = index.entries.filter(col("period").isin(weeks))
        new_df = exclude_known_keys(
            valid_df.distinct(), index.key, known_keys_df, among=valid_df
        )
        # Index the whole batch to avoid running the comparison twice; duplicate digests are harmless.
        notes = index.notes_with(valid_df, row_count) | {"batch_id": batch_id}
        store.append(
            new_df.withColumn("batch_id", lit(batch_id).cast("long")),
            table,
            MESSAGE_SCHEMA,
            notes,
        )
    return store.read_current(spark, table, MESSAGE_SCHEMA, weeks).filter(
        col("batch_id") == batch_id
    )


def stream_chat_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Deduplicate redelivered and cross-posted channel messages, emitting each exactly once."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(POST_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    posts_df = reader.parquet(f"{data_dir}/{{chat_messages.parquet}}")
    table = f"{output_dir}/messages"

    writer = posts_df.writeStream.foreachBatch(
        lambda df, batch_id: append_new_messages(df, table, batch_id)
    )
    writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return store.read_current(spark, table, MESSAGE_SCHEMA).select(
        *MESSAGE_KEY, length("text").alias("text_length")
    )


def stream_chat_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain hourly counts of messages and threat messages. Late messages update their hour regardless of delay."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(POST_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    posts_df = reader.parquet(f"{data_dir}/{{chat_messages.parquet}}")
    lexicon_df = spark.read.parquet(f"{data_dir}/lexicon.parquet")
    table = f"{output_dir}/hourly_counts"

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        manifest = store.read_manifest(spark, table)
        if batch_id <= manifest["notes"].get("batch_id", -1):
            return
        hour = clock.hour_no(col("posted_at"))
        new_df = clean_messages(
            append_new_messages(batch_df, f"{output_dir}/messages", batch_id),
            lexicon_df,
        ).select(
            clock.epoch_hour_to_timestamp(hour).alias("utc_hour"),
            lit(1).alias("messages_count"),
            col("has_threat").alias("has_threat_sum"),
            trunc(clock.hour_to_date(hour), "year").alias("period"),
        )
        affected_years = [
            row.period for row in new_df.select("period").distinct().collect()
        ]
        counts_df = (
            store.read_current(spark, table, HOURLY_SCHEMA, affected_years)
            .unionByName(new_df)
            .groupBy("period", "utc_hour")
            .agg(
                F.sum("messages_count").alias("messages_count"),
                F.sum("has_threat_sum").alias("has_threat_sum"),
            )
        )
        with store.new_version(
            spark, table, replaces=affected_years, notes={"batch_id": batch_id}
        ) as version_dir:
            counts_df.write.partitionBy("period").parquet(version_dir)

    writer = posts_df.writeStream.foreachBatch(upsert_counts).trigger(**trigger)
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return store.read_current(spark, table, HOURLY_SCHEMA).drop("period")


def stream_chat_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain message counts over 3-hour and 24-hour sliding windows with a 1-hour slide."""
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(POST_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    posts_df = reader.parquet(f"{data_dir}/{{chat_messages.parquet}}")
    table = f"{output_dir}/sliding_counts"

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.read_manifest(spark, table)["notes"].get("batch_id", -1):
            return
        # Pre-aggregate by hour to avoid exploding every message into its 24 windows.
        window_end = col("hour_no") + col("age")
        new_df = (
            append_new_messages(batch_df, f"{output_dir}/messages", batch_id)
            .groupBy(clock.hour_no(col("posted_at")).alias("hour_no"))
            .count()
            .withColumn("age", explode(sequence(lit(1), lit(24))))
            .select(
                clock.epoch_hour_to_timestamp(window_end).alias("window_end"),
                when(col("age") <= 3, col("count"))
                .otherwise(0)
                .alias("msg_count_last_3h"),
                col("count").alias("msg_count_last_24h"),
                trunc(clock.hour_to_date(window_end), "year").alias("period"),
            )
        )
        affected_years = [
            row.period for row in new_df.select("period").distinct().collect()
        ]
        counts_df = (
            store.read_current(spark, table, SLIDING_SCHEMA, affected_years)
            .unionByName(new_df)
            .groupBy("period", "window_end")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("msg_count_last_3h", "msg_count_last_24h")
                ]
            )
        )
        with store.new_version(
            spark, table, replaces=affected_years, notes={"batch_id": batch_id}
        ) as version_dir:
            counts_df.write.partitionBy("period").parquet(version_dir)

    writer = posts_df.writeStream.foreachBatch(upsert_counts).trigger(**trigger)
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return store.read_current(spark, table, SLIDING_SCHEMA).drop("period")


def stream_late_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count posts per channel and hour with one hour of allowed lateness, and write late posts to a side table.

    Lateness is based on each row's own timestamps. A watermark would depend on other arrivals and drop late rows.
    """
    output_dir = output_dir or store.create_scratch_dir(spark)
    hour = clock.hour_no(col("posted_at"))
    posts_df = (
        spark.readStream.schema(POST_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{chat_messages.parquet}}")
        .filter(col("posted_at").isNotNull())
        .withColumn(
            "is_late",
            col("received_at")
            > clock.epoch_hour_to_timestamp(hour + 1 + ALLOWED_LATENESS_HOURS),
        )
        .withColumn("period", trunc(clock.hour_to_date(hour), "week"))
    )
    counts_table = f"{output_dir}/lateness"
    late_posts_table = f"{output_dir}/late_posts"

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("channel", "utc_hour", "period").agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            F.sum("late_rows").alias("late_rows"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.read_manifest(spark, late_posts_table)["notes"].get(
            "batch_id", -1
        ):
            late_df = batch_df.filter(col("is_late")).drop("is_late")
            store.append(
                late_df, late_posts_table, LATE_POST_SCHEMA, {"batch_id": batch_id}
            )
        if batch_id > store.read_manifest(spark, counts_table)["notes"].get(
            "batch_id", -1
        ):
            counts_df = batch_df.groupBy(
                "channel",
                clock.epoch_hour_to_timestamp(hour).alias("utc_hour"),
                "period",
            ).agg(
                count_if(~col("is_late")).alias("on_time_rows"),
                count_if("is_late").alias("late_rows"),
            )
            store.append(
                counts_df,
                counts_table,
                LATENESS_SCHEMA,
                {"batch_id": batch_id},
                merge=merge_counts,
            )

    writer = posts_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
    return store.read_current(
        spark, counts_table, LATENESS_SCHEMA, merge=merge_counts
    ).drop("period")


def stream_chat_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Emit each hour's count of distinct, on-time messages once, after the watermark passes the end of the hour.

    Unlike ``stream_chat_hourly``, emitted counts are final, so state older than the allowed lateness is evicted.
    Posts with an event time after their arrival time are ignored, as they would advance the watermark prematurely.
    A backlog is processed in bounded batches, in file arrival order. Messages whose file arrives after their window
    has closed are dropped; their count is logged and accumulated in the manifest notes of the ``dropped`` table.
    """
    output_dir = output_dir or store.create_scratch_dir(spark)
    reader = spark.readStream.schema(POST_SCHEMA).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    posts_df = reader.parquet(f"{data_dir}/{{chat_messages.parquet}}")
    cutoff_time = clock.epoch_hour_to_timestamp(
        clock.hour_no(col("posted_at")) + 1 + ALLOWED_LATENESS_HOURS
    )
    counts_df = (
        posts_df.filter(
            col("text").isNotNull()
            & col("received_at").between(col("posted_at"), cutoff_time)
        )
        .select("posted_at", sha2("text", 256).alias("digest"))
        .withWatermark("posted_at", f"{1 + ALLOWED_LATENESS_HOURS} hours")
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        .groupBy(window("posted_at", "1 hour"), unix_micros("posted_at"), "digest")
        .count()
        .groupBy(window("window", "1 hour"))
        .agg(count("*").alias("messages_count"))
        .select(col("window.start").alias("utc_hour"), "messages_count")
    )
    writer = counts_df.writeStream.format("parquet").trigger(**trigger)
    query = writer.start(
        f"{output_dir}/closed_hours", checkpointLocation=f"{output_dir}/checkpoint"
    )

    drop_metrics = {"batch_id": -1, "messages": 0}
    terminated = False
    drop_metrics |= store.read_manifest(spark, f"{output_dir}/dropped")["notes"]
    while not terminated:
        terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and progress.batchId > drop_metrics["batch_id"]:
                drop_metrics = {
                    "batch_id": progress.batchId,
                    "messages": drop_metrics["messages"] + dropped_count,
                }
                with store.new_version(
                    spark, f"{output_dir}/dropped", notes=drop_metrics
                ):
                    log.warning(
                        "Closed hours: %d messages arrived after their hour was closed.",
                        dropped_count,
                    )
    return spark.read.schema(counts_df.schema).parquet(f"{output_dir}/closed_hours")


JOBS = [
    stream_chat_dedupe,
    stream_chat_hourly,
    stream_chat_sliding_counts,
    stream_late_messages,
    stream_chat_closed_hours,
]
