"""Channel message cleaning, export, vocabulary fitting, the hourly feature store, and profiling."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    first,
    get,
    greatest,
    lag,
    last_day,
    lead,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    months_between,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    translate,
    trunc,
    try_divide,
    when,
    zip_with,
)

from tocsin.functions import clock
from tocsin.operators.statistics import exact_quantiles, histogram
from tocsin.operators.words import apply_lexicon, explode_ngrams
from tocsin.plans.alarm_grid import MAX_BROADCAST_HOURS
from tocsin.sources import store
from tocsin.sources.increments import iter_pending_increments

log = logging.getLogger(__name__)

POST_SCHEMA = "message_id bigint, channel string, posted_at timestamp, text string, received_at timestamp"
EXPORT_SCHEMA = "message_id bigint, channel string, posted_at timestamp, text string"
RECEIVED_SCHEMA = "posted_at timestamp, text string, hour_no bigint, period date"
CHAT_SCHEMA = """
    utc_hour timestamp, messages_count bigint, has_threat_sum bigint, msg_count_last_3h bigint,
    msg_count_last_24h bigint, threat_diff_1h bigint, term_counts array<bigint>,
    hour_no bigint, own_messages bigint, own_threats bigint, own_terms array<bigint>, period date
"""

# Deduplication key: posts with the same timestamp and text are one message, even across channels.
MESSAGE_KEY = ["posted_at", "text"]
CHAT_FEATURES = [
    "messages_count",
    "has_threat_sum",
    "msg_count_last_3h",
    "msg_count_last_24h",
    "threat_diff_1h",
]
HOURLY_TOTAL_COLUMNS = ["hour_no", "own_messages", "own_threats", "own_terms"]
LOOKBACK_HOURS = 24
VOCABULARY_SIZE = 15
EXPORT_START = datetime.combine(clock.FIRST_DAY, time(), UTC)

# Use Unicode character classes, since most messages are Cyrillic.
LINK_PATTERN = r"(?U)(?:https?://|www\.)\S+"
MENTION_DIGIT_OR_SYMBOL_PATTERN = r"(?U)@[\p{L}\p{N}_]+|[^\p{L}\s_\p{Nl}\p{No}]"
LONG_WORD_PATTERN = r"[\p{L}\p{N}]{3,}"

# Word stems that indicate an air threat.
THREAT_STEMS = (
    "пуск",
    "виліт",
    "баліст",
    "мопед",
    "шахед",
    "ракет",
    "укриття",
    "увага",
    "зліт",
    "міг",
    "кінжал",
    "бпла",
    "загроз",
)
# The threat types whose mentions are tracked over time.
TRACKED_KEYWORDS = ("шахед", "балістика", "міг", "кинджал")


# Cleaning and export


def clean_messages(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each message's tokens (``words``), the joined tokens (``clean_text``) and a ``has_threat`` flag.

    Links, mentions, digits, symbols, stop words and words of one or two characters are dropped.
    """
    without_links = regexp_replace(lower("text"), LINK_PATTERN, "")
    plain_text = regexp_replace(without_links, MENTION_DIGIT_OR_SYMBOL_PATTERN, "")
    tokenized = messages.withColumn(
        "words", regexp_extract_all(plain_text, lit(LONG_WORD_PATTERN), 0)
    )
    has_threat = reduce(
        or_, [col("clean_text").contains(stem) for stem in THREAT_STEMS]
    )
    return (
        apply_lexicon(tokenized, MESSAGE_KEY, lexicon, "chat_stop")
        .withColumn("clean_text", array_join("words", " "))
        .withColumn("has_threat", has_threat.cast("int"))
    )


def chat_message_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean channel messages, and flag those that mention an air threat."""
    posts = spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")
    messages = posts.select(*MESSAGE_KEY).dropna().distinct()
    return clean_messages(messages, lexicon).select(
        "posted_at",
        "text",
        "clean_text",
        "has_threat",
        length("text").alias("text_length"),
    )


def chat_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = EXPORT_START,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Export the messages of some or all channels to CSV in time order, preserving their text exactly.

    The range ends at the latest ``received_at``. The ``messages`` directory holds globally sorted files, and
    ``channels`` holds the message count per channel. Duplicates are kept; empty text is written as null.
    """
    output_dir = output_dir or store.create_scratch_dir(spark)
    posts = spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    max_received_at = posts.agg(F.max("received_at")).scalar()
    filtered_posts = posts.filter(col("posted_at").between(lit(start), max_received_at))
    if channels is not None:
        filtered_posts = filtered_posts.filter(col("channel").isin(*channels))

    # Standard quoting, with no trimming or rounding. Set charToEscapeQuoteEscaping so it does not default to NUL.
    csv_options = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    }
    # Break ties by input position to avoid skew: a heavily duplicated post can then span several partitions.
    (
        filtered_posts.withColumn("place", monotonically_increasing_id())
        .orderBy("posted_at", "place")
        .select(
            "message_id", "channel", "posted_at", nullif("text", lit("")).alias("text")
        )
        .write.options(**csv_options)
        .csv(f"{output_dir}/messages")
    )
    channel_counts = filtered_posts.groupBy("channel").agg(
        F.count("*").alias("messages")
    )
    channel_counts.write.options(**csv_options).csv(f"{output_dir}/channels")
    log.info(
        "Chat export: the number of messages per channel is in %s/channels.", output_dir
    )

    # Use a null sentinel that never occurs, so a quoted empty channel name is read as an empty string.
    reader = spark.read.schema(EXPORT_SCHEMA).options(
        **csv_options, multiLine=True, nullValue="\uffff\uffff"
    )
    return reader.csv(f"{output_dir}/messages")


# Vocabulary


def prepare_ordered_messages(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate, sort, clean and checkpoint messages.

    Returns ``hour_no``, ``words``, ``has_threat``, the partition ID ``slice_no`` and the sort key ``turn``, which
    increases by posting time, then text. Range partitioning into equal sizes spreads a busy hour across many tasks.
    """
    sorted_messages = (
        posts.select(*MESSAGE_KEY)
        .dropna()
        .distinct()
        .repartitionByRange(*MESSAGE_KEY)
        .sortWithinPartitions(*MESSAGE_KEY)
        .withColumns(
            {"slice_no": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
    )
    return (
        clean_messages(sorted_messages, lexicon)
        .select(
            clock.hour_no(col("posted_at")).alias("hour_no"),
            "slice_no",
            "turn",
            "words",
            "has_threat",
        )
        .checkpoint()
    )


def extract_terms(messages: DataFrame) -> DataFrame:
    """Return ``hour_no`` and ``term`` for every unigram and bigram in the output of ``prepare_ordered_messages``.

    Each hour is treated as one document, so a bigram may span two messages. The document is never materialized:
    bigrams within a message come from its own row, and those that cross a message or partition boundary need only
    the preceding word.
    """
    message_ngrams = explode_ngrams(messages, "hour_no", sizes=[1, 2])

    boundary_words = messages.filter(F.size("words") > 0).withColumns(
        {"first": element_at("words", 1), "last": element_at("words", -1)}
    )
    prev_message_word = lag("last").over(
        Window.partitionBy("hour_no", "slice_no").orderBy("turn")
    )
    cross_message = boundary_words.select(
        "hour_no", concat(prev_message_word, lit(" "), "first").alias("term")
    )

    prev_partition_word = lag("last").over(
        Window.partitionBy("hour_no").orderBy("slice_no")
    )
    cross_partition = (
        boundary_words.groupBy("hour_no", "slice_no")
        .agg(
            min_by("first", "turn").alias("first"), max_by("last", "turn").alias("last")
        )
        .select("hour_no", concat(prev_partition_word, lit(" "), "first").alias("term"))
    )
    return message_ngrams.unionByName(
        cross_message.unionByName(cross_partition).dropna()
    )


def save_vocabulary(
    messages: DataFrame, table: str, size: int = VOCABULARY_SIZE
) -> None:
    """Save the most frequent terms in the ordered messages with their feature names, indexed in code point order."""
    vocabulary = (
        extract_terms(messages)
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(desc("occurrences"), "term")
        .limit(size)
        .select(
            "term",
            (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
            concat(lit("nlp_"), translate("term", " ", "_")).alias("feature_name"),
            "occurrences",
        )
    )
    with store.new_version(messages.sparkSession, table) as version_dir:
        vocabulary.write.parquet(version_dir)


def chat_vocabulary_fit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the most frequent unigrams and bigrams, used as hourly chat features."""
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    posts = spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")
    save_vocabulary(
        prepare_ordered_messages(posts, lexicon), f"{store_dir}/chat_vocabulary"
    )
    return spark.read.parquet(
        store.get_current_folder(spark, f"{store_dir}/chat_vocabulary")
    )


# Hourly features


def aggregate_hourly_totals(messages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate ordered messages into ``HOURLY_TOTAL_COLUMNS``: message, threat and vocabulary term counts."""
    terms = [row.term for row in vocabulary.orderBy("term_index").collect()]
    term_counts = (
        extract_terms(messages)
        .filter(col("term").isin(terms))
        .groupBy("hour_no")
        .agg(
            array(*[count_if(col("term") == term) for term in terms])
            .cast("array<long>")
            .alias("own_terms")
        )
    )
    return (
        messages.groupBy("hour_no")
        .agg(
            F.count("*").alias("own_messages"), F.sum("has_threat").alias("own_threats")
        )
        .join(term_counts, "hour_no", "left")
        .withColumn(
            "own_terms", coalesce("own_terms", array_repeat(lit(0), len(terms)))
        )
    )


def hourly_features(totals: DataFrame, through: int | None = None) -> DataFrame:
    """Zero-fill missing hours, extending to ``through`` if that is later, and add the ``CHAT_FEATURES``.

    Features use only earlier hours, to avoid leaking the current hour's alarms. ``term_counts`` is added when
    ``totals`` has ``own_terms``. There is one row per hour, so the windows do not need partitioning.
    """
    hour = col("hour_no")
    hour_window = Window.orderBy("hour_no")
    gap_end = coalesce(lead(hour).over(hour_window) - 1, greatest(hour, lit(through)))
    is_observed = col("filled_hour") == hour
    total_cols = [
        when(is_observed, col(name)).alias(name)
        for name in totals.columns
        if name != "hour_no"
    ]
    filled_totals = (
        clock.explode_hours(
            totals.withColumn("gap_end", gap_end), "filled_hour", hour, col("gap_end")
        )
        .select(col("filled_hour").alias("hour_no"), *total_cols)
        .fillna(0, ["own_messages", "own_threats"])
    )

    features = {
        "messages_count": lag("own_messages").over(hour_window),
        "has_threat_sum": lag("own_threats").over(hour_window),
        "msg_count_last_3h": F.sum("own_messages").over(
            hour_window.rowsBetween(-3, -1)
        ),
        "msg_count_last_24h": F.sum("own_messages").over(
            hour_window.rowsBetween(-LOOKBACK_HOURS, -1)
        ),
        "threat_diff_1h": lag("own_threats").over(hour_window)
        - lag("own_threats", 2).over(hour_window),
    }
    if "own_terms" in totals.columns:
        zeros = array_repeat(lit(0), first(F.size("own_terms")).over(hour_window))
        features["term_counts"] = coalesce(lag("own_terms").over(hour_window), zeros)
        features["own_terms"] = coalesce("own_terms", zeros)
    return filled_totals.withColumns(features).fillna(0, CHAT_FEATURES)


def read_recent_totals(spark: SparkSession, table: str, start: int) -> DataFrame:
    """Read the stored totals needed for features from hour ``start`` on, always including the last stored hour."""
    since = start - LOOKBACK_HOURS
    since = min(
        since, store.read_manifest(spark, table)["notes"].get("last_hour") or since
    )
    return store.read_range(
        spark, table, CHAT_SCHEMA, "utc_hour", clock.utc_datetime(since)
    ).select(*HOURLY_TOTAL_COLUMNS)


def chat_store_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Incrementally load newly received messages into the hourly chat feature store.

    The store keeps the messages and hourly totals alongside the features. A late-arriving message therefore only
    requires reaggregating its own hour, loaded source files are not needed again, and rolling features continue
    across increments. The first load fits a vocabulary unless one has been saved. The saved vocabulary is used
    as is, and all hours are reaggregated if its version changes.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    source = f"{data_dir}/chat_messages.parquet"
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")

    table = f"{store_dir}/chat"
    vocabulary_table = f"{store_dir}/chat_vocabulary"
    message_table = f"{store_dir}/chat_messages"
    metadata = store.read_manifest(spark, table)["notes"]
    pending = list(
        iter_pending_increments(spark, source, "received_at", table, increments)
    )
    if pending and not store.read_manifest(spark, vocabulary_table)["version"]:
        save_vocabulary(
            prepare_ordered_messages(spark.read.parquet(source), lexicon),
            vocabulary_table,
        )
    vocabulary_version = store.read_manifest(spark, vocabulary_table)["version"]

    def recompute_hours(affected_hours: DataFrame, progress: dict) -> None:
        affected_hours = (
            affected_hours.select("hour_no", "period").distinct().checkpoint()
        )
        first_hour, weeks, num_hours = affected_hours.agg(
            F.min("hour_no"), collect_set("period"), F.count("*")
        ).first()
        if num_hours <= MAX_BROADCAST_HOURS:
            affected_hours = broadcast(affected_hours)
        affected_messages = (
            store.read_current(spark, message_table, RECEIVED_SCHEMA, weeks)
            .filter(col("hour_no") >= first_hour)
            .join(affected_hours, "hour_no", "left_semi")
        )
        vocabulary = spark.read.parquet(
            store.get_current_folder(spark, vocabulary_table)
        )
        updated_totals = aggregate_hourly_totals(
            prepare_ordered_messages(affected_messages, lexicon), vocabulary
        )

        stored_totals = (
            store.read_current(spark, table, CHAT_SCHEMA)
            .filter(col("own_messages") > 0)
            .select(*HOURLY_TOTAL_COLUMNS)
        )
        totals = (
            stored_totals.join(affected_hours, "hour_no", "left_anti")
            .unionByName(updated_totals)
            .checkpoint()
        )
        features = (
            hourly_features(totals)
            .withColumn("utc_hour", clock.epoch_hour_to_timestamp(col("hour_no")))
            .withColumn("period", trunc(clock.hour_to_date(col("hour_no")), "year"))
        )
        year_partitions = store.read_manifest(spark, table)["partitions"]
        new_metadata = {
            "last_hour": totals.agg(F.max("hour_no")).first()[0],
            "vocabulary_version": vocabulary_version,
        }
        with store.new_version(
            spark, table, replaces=year_partitions, notes=progress | new_metadata
        ) as version_dir:
            features.write.partitionBy("period").parquet(version_dir)

    if metadata.get("vocabulary_version", vocabulary_version) != vocabulary_version:
        recompute_hours(store.read_current(spark, message_table, RECEIVED_SCHEMA), {})
    for posts, progress in pending:
        new_messages = (
            posts.select(*MESSAGE_KEY, clock.hour_no(col("posted_at")).alias("hour_no"))
            .dropna()
            .withColumn("period", trunc(clock.hour_to_date(col("hour_no")), "week"))
        )
        # A message stored twice, by a retry after a failure here or as a late duplicate, is still counted once.
        store.append(
            new_messages, message_table, RECEIVED_SCHEMA, merge=lambda df: df.distinct()
        )
        recompute_hours(new_messages, progress)
    return store.read_current(spark, table, CHAT_SCHEMA).select(
        "utc_hour", *CHAT_FEATURES, "term_counts"
    )


# Profiling


def chat_tfidf_keywords(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Score the most frequent chat words by their mean TF-IDF over all messages."""
    store.ensure_checkpoint_dir(spark)
    posts = spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")
    messages = (
        clean_messages(posts.select(*MESSAGE_KEY).dropna().distinct(), lexicon)
        .select("words")
        .checkpoint()
    )

    word_counts = (
        messages.select(explode("words").alias("term")).groupBy("term").count()
    )
    occurrences = dict(word_counts.orderBy(desc("count"), "term").take(count))

    # Group by term frequency vector: it fully determines a message's weights, and many messages share one.
    term_freqs = [
        F.size("words") - F.size(array_remove("words", term)) for term in occurrences
    ]
    tf_vectors = (
        messages.groupBy(array(*term_freqs).cast("array<int>").alias("tf"))
        .count()
        .checkpoint()
    )
    doc_freq_aggs = [
        F.sum(when(col("tf")[index] > 0, col("count")))
        for index in range(len(occurrences))
    ]
    num_docs, *doc_freqs = tf_vectors.agg(
        coalesce(F.sum("count"), lit(0)), *doc_freq_aggs
    ).first()

    doc_freq_array = lit(doc_freqs).cast("array<long>")
    index = col("index")
    weights = zip_with(
        "tf",
        doc_freq_array,
        lambda tf, doc_freq: tf * (F.log((1 + num_docs) / (1 + doc_freq)) + 1),
    )
    return (
        tf_vectors.withColumn("weights", weights)
        .withColumn(
            "length", sqrt(aggregate("weights", lit(0.0), lambda acc, x: acc + x * x))
        )
        .select("count", "length", posexplode("weights").alias("index", "weight"))
        .groupBy(index)
        .agg(
            (F.sum(try_divide("weight", "length") * col("count")) / num_docs).alias(
                "mean_tfidf"
            )
        )
        .select(
            lit(list(occurrences)).cast("array<string>")[index].alias("term"),
            lit(list(occurrences.values()))
            .cast("array<long>")[index]
            .alias("occurrences"),
            doc_freq_array[index].alias("df"),
            "mean_tfidf",
        )
    )


def chat_keyword_trends(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = TRACKED_KEYWORDS
) -> DataFrame:
    """Count the messages that mention each threat type per local month."""
    local_date = clock.hour_to_date(
        clock.epoch_to_wall_hour(clock.hour_no(col("posted_at")))
    )
    mentions = array(
        *[count_if(col("clean_text").contains(keyword)) for keyword in keywords]
    )
    monthly = (
        chat_message_clean(spark, data_dir)
        .groupBy(trunc(local_date, "month").alias("month"))
        .agg(mentions.alias("mentions"))
    )

    # Zero-fill the gap between each month and the next one that has messages.
    months_to_next = coalesce(
        months_between(lead("month").over(Window.orderBy("month")), "month"), lit(1)
    )
    return (
        monthly.withColumn("gap", months_to_next.cast("int") - 1)
        .withColumn("age", explode(sequence(lit(0), "gap")))
        .select("*", posexplode(lit(list(keywords))).alias("index", "keyword"))
        .select(
            last_day(add_months("month", "age")).alias("month_end"),
            "keyword",
            when(col("age") == 0, get("mentions", "index"))
            .otherwise(0)
            .alias("mentions"),
        )
    )


def chat_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per local week from Monday to Sunday, without gaps."""
    messages = (
        spark.read.parquet(f"{data_dir}/chat_messages.parquet")
        .select(*MESSAGE_KEY)
        .dropna()
        .distinct()
    )
    local_date = clock.hour_to_date(
        clock.epoch_to_wall_hour(clock.hour_no(col("posted_at")))
    )
    weekly = messages.groupBy(
        date_add(trunc(local_date, "week"), 6).alias("sunday")
    ).count()

    # Zero-fill the gap between each week and the next one that has messages.
    days_to_next = coalesce(
        datediff(lead("sunday").over(Window.orderBy("sunday")), "sunday"), lit(7)
    )
    return (
        weekly.withColumn("gap", days_to_next - 7)
        .withColumn("age", explode(sequence(lit(0), "gap", lit(7))))
        .select(
            date_add("sunday", "age").alias("week_end"),
            when(col("age") == 0, col("count")).otherwise(0).alias("message_count"),
        )
    )


def chat_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of message counts by local weekday and hour."""
    messages = (
        spark.read.parquet(f"{data_dir}/chat_messages.parquet")
        .select(*MESSAGE_KEY)
        .dropna()
        .distinct()
    )
    counts = (
        messages.withColumns(clock.calendar_fields(clock.hour_no(col("posted_at"))))
        .groupBy("day_of_week")
        .pivot("hour", list(range(24)))
        .count()
        .toDF("day_of_week", *[f"h{hour:02d}" for hour in range(24)])
    )
    weekdays = spark.range(1).select(
        posexplode(lit(clock.WEEKDAYS)).alias("day_of_week", "day_name")
    )
    return weekdays.join(counts, "day_of_week", "left").fillna(0)


def chat_length_histogram(
    spark: SparkSession, data_dir: str, below: int = 400, bins: int = 60
) -> DataFrame:
    """Return a histogram of message lengths under ``below``, with the median length of all messages."""
    store.ensure_checkpoint_dir(spark)
    messages = (
        spark.read.parquet(f"{data_dir}/chat_messages.parquet")
        .select(*MESSAGE_KEY)
        .dropna()
        .distinct()
    )
    lengths = messages.groupBy(length("text").alias("value")).count().checkpoint()
    median = exact_quantiles(lengths, [], {"median": 0.5}).first().median
    return histogram(
        lengths.filter(col("value") < below), col("value"), bins, weight="count"
    ).select(
        "bin",
        "bin_start",
        col("row_count").alias("message_count"),
        lit(median).cast("double").alias("median_length"),
    )


JOBS = [
    chat_message_clean,
    chat_export,
    chat_vocabulary_fit,
    chat_store_update,
    chat_tfidf_keywords,
    chat_keyword_trends,
    chat_weekly_volume,
    chat_activity_heatmap,
    chat_length_histogram,
]
