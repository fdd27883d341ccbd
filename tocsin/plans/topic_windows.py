"""Daily report features: article volume, topic diversity and novelty over trailing windows before each date.

In this module, ``articles`` is a DataFrame with ``report_date``, topic ``cluster`` and ``vector`` columns.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    last,
    lead,
    length,
    lit,
    log,
    min_by,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tocsin.functions import clock
from tocsin.operators.statistics import with_running_totals
from tocsin.plans.reports import ARTICLE_SCHEMA, report_store_update
from tocsin.plans.topics import (
    NUM_CLUSTERS,
    apply_topic_model,
    fit_topic_model,
    tokenise,
    with_ngram_words,
)
from tocsin.sources import store

WINDOW_DAYS = [7, 30]
WINDOW_KEY = ["report_date", "window_days"]
WINDOW_METRICS = [
    "news_count",
    "avg_dist_centroid",
    "anomaly_count",
    "topic_entropy",
    "dom_cluster_share",
    "news_velocity",
    "centroid_shift",
]
WINDOW_FEATURES = [
    f"{metric}_{days}d" for days in WINDOW_DAYS for metric in WINDOW_METRICS
]
REPORT_FEATURES = ["text_length", "cluster_counts", *WINDOW_FEATURES]

ANOMALY_QUANTILE = 0.9
# Added to each cluster's share, so that the entropy is defined for empty clusters.
SMOOTHING = 1e-10
# Each window is compared with the previous one, so the metrics need twice the longest window of history.
LOOKBACK = timedelta(days=2 * max(WINDOW_DAYS))
# Target number of vector elements per task when splitting a date's vectors across tasks.
NUMBERS_PER_TASK = 2_000_000
MAX_BROADCAST_DAYS = 1_000_000
TOPIC_SCHEMA = """
    url string, article_id bigint, report_date date, text_length int, cluster int, components array<double>, period date
"""


def aggregate_window_totals(articles: DataFrame) -> DataFrame:
    """Compute the sum-based statistics of each window, pre-aggregating by day and vector dimension (``axis``).

    The cluster is one-hot encoded as ten dimensions prepended to the vector. Cosine similarity is scale-invariant,
    so a window's vector sum is used as its centroid.
    """
    cluster_one_hot = array(
        *[(col("cluster") == cluster).cast("double") for cluster in range(NUM_CLUSTERS)]
    )
    daily_sums = (
        articles.select(
            "report_date",
            posexplode(concat(cluster_one_hot, "vector")).alias("axis", "value"),
        )
        .groupBy("report_date", "axis")
        .agg(F.sum("value").alias("value"))
        .withColumn("day_no", unix_date("report_date"))
    )

    by_day = Window.partitionBy("axis").orderBy("day_no")
    window_sums = [
        struct(
            lit(days).alias("window_days"),
            coalesce(
                F.sum("value").over(by_day.rangeBetween(-days, -1)), lit(0.0)
            ).alias("now"),
            coalesce(
                F.sum("value").over(by_day.rangeBetween(-2 * days, -days - 1)), lit(0.0)
            ).alias("before"),
        )
        for days in WINDOW_DAYS
    ]
    current_sum = col("now")
    previous_sum = col("before")
    is_cluster_axis = col("axis") < NUM_CLUSTERS
    return (
        daily_sums.withColumn("spans", array(*window_sums))
        .select("report_date", "axis", inline("spans"))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum(when(is_cluster_axis, current_sum)).cast("long").alias("news_count"),
            F.sum(when(is_cluster_axis, previous_sum))
            .cast("long")
            .alias("count_before"),
            sort_array(collect_list(when(is_cluster_axis, current_sum))).alias(
                "cluster_sizes"
            ),
            sort_array(collect_list(when(~is_cluster_axis, struct("axis", "now"))))[
                "now"
            ].alias("centroid"),
            sqrt(F.sum(when(~is_cluster_axis, current_sum * current_sum))).alias(
                "centroid_norm"
            ),
            sqrt(F.sum(when(~is_cluster_axis, previous_sum * previous_sum))).alias(
                "norm_before"
            ),
            F.sum(when(~is_cluster_axis, current_sum * previous_sum)).alias("overlap"),
        )
    )


def compute_centroid_distances(
    articles: DataFrame, window_totals: DataFrame
) -> DataFrame:
    """Return the ``count`` of articles at each cosine ``distance`` from the centroid, for every window.

    Each date belongs to up to 37 windows. Their centroids are cogrouped with the date's distinct vectors, so a single
    matrix multiplication gives all the cosine similarities. High-volume dates are salted to limit skew.
    """
    splits = articles.groupBy("report_date").agg(
        ceil(F.sum(size("vector")) / NUMBERS_PER_TASK).alias("parts")
    )
    splits = splits.withColumnRenamed("report_date", "day").checkpoint()
    if splits.count() <= MAX_BROADCAST_DAYS:
        splits = broadcast(splits)
    vectors = (
        articles.groupBy(col("report_date").alias("day"), "vector")
        .count()
        .join(splits, "day")
        .select(
            "day", pmod(xxhash64("vector"), "parts").alias("part"), "vector", "count"
        )
    )
    centroids = (
        window_totals.withColumn("age", explode(sequence(lit(1), "window_days")))
        .withColumn("day", date_sub("report_date", "age"))
        .join(splits, "day")
        .select(
            "day",
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            *WINDOW_KEY,
            "centroid",
        )
    )

    def compute_cosine_similarities(
        vectors_pdf: pd.DataFrame, centroids_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if vectors_pdf.empty or centroids_pdf.empty:
            return pd.DataFrame()
        vector_matrix = np.stack(vectors_pdf["vector"])
        centroid_matrix = np.stack(centroids_pdf["centroid"])
        norms = np.outer(
            np.linalg.norm(centroid_matrix, axis=1),
            np.linalg.norm(vector_matrix, axis=1),
        )
        rows, cols = np.nonzero(norms)
        cosine = (centroid_matrix @ vector_matrix.T)[rows, cols] / norms[rows, cols]
        return (
            centroids_pdf[WINDOW_KEY]
            .iloc[rows]
            .assign(cosine=cosine, count=vectors_pdf["count"].to_numpy()[cols])
        )

    return (
        vectors.groupBy("day", "part")
        .cogroup(centroids.groupBy("day", "part"))
        .applyInPandas(
            compute_cosine_similarities,
            "report_date date, window_days int, cosine double, count bigint",
        )
        .groupBy(*WINDOW_KEY, F.round(1 - col("cosine"), 9).alias("distance"))
        .agg(F.sum("count").alias("count"))
    )


def window_measures(articles: DataFrame) -> DataFrame:
    """Compute the trailing ``WINDOW_METRICS`` for each date with articles and each ``window_days``.

    Windows exclude the date itself. An empty window has zero counts and nulls for the other metrics. Cosine distance
    is undefined for zero vectors, and is rounded to nine decimals so that ties do not depend on summation order.
    """
    window_totals = aggregate_window_totals(articles).checkpoint()
    distances = compute_centroid_distances(articles, window_totals)

    # A distance is >= the interpolated quantile if and only if it is >= the value at the rounded-up rank.
    is_anomaly = col("rank") > ceil((col("rank_total") - 1) * ANOMALY_QUANTILE)
    exact_sum = F.sum(col("distance").cast("decimal(10,9)") * col("count")).cast(
        "double"
    )
    distance_stats = (
        with_running_totals(distances, WINDOW_KEY, "distance", rank=col("count"))
        .groupBy(*WINDOW_KEY)
        .agg(
            try_divide(exact_sum, F.sum("count")).alias("avg_dist_centroid"),
            F.sum(when(is_anomaly, col("count"))).alias("anomaly_count"),
        )
    )

    total = nullif("news_count", lit(0))
    shares = transform(
        "cluster_sizes",
        lambda count: (count / total + SMOOTHING) / (1 + NUM_CLUSTERS * SMOOTHING),
    )
    centroid_shift = 1 - try_divide(
        "overlap", col("centroid_norm") * col("norm_before")
    )
    return window_totals.join(distance_stats, WINDOW_KEY, "left").select(
        *WINDOW_KEY,
        "news_count",
        "avg_dist_centroid",
        coalesce("anomaly_count", lit(0)).alias("anomaly_count"),
        aggregate(
            shares, lit(0.0), lambda entropy, share: entropy - share * log(share)
        ).alias("topic_entropy"),
        (array_max("cluster_sizes") / total).alias("dom_cluster_share"),
        (total - col("count_before")).alias("news_velocity"),
        F.round(centroid_shift, 9).alias("centroid_shift"),
    )


def window_measures_by_day(articles: DataFrame) -> DataFrame:
    """Compute the window metrics after aggregating each day to its mean vector and most frequent cluster.

    Ties are broken by the lowest cluster ID. Null metrics, such as those at the start of the series, are
    backward-filled from the nearest later day; rows that still contain nulls are dropped.
    """
    mean_vectors = (
        articles.select("report_date", posexplode("vector").alias("axis", "value"))
        .groupBy("report_date", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("report_date")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("vector"))
    )
    dominant_cluster = min_by("cluster", struct(-col("count"), "cluster"))
    daily_topics = (
        articles.groupBy("report_date", "cluster")
        .count()
        .groupBy("report_date")
        .agg(F.sum("count").alias("article_count"), dominant_cluster.alias("cluster"))
        .join(mean_vectors, "report_date")
        .checkpoint()
    )

    by_date_desc = Window.partitionBy("window_days").orderBy(desc("report_date"))
    return (
        window_measures(daily_topics)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(by_date_desc)
                for name in WINDOW_METRICS
            }
        )
        .dropna()
        .join(daily_topics, "report_date")
        .select(
            *WINDOW_KEY,
            "article_count",
            col("cluster").alias("day_cluster"),
            *WINDOW_METRICS,
        )
    )


def update_topic_store(lexicon: DataFrame, store_dir: str) -> None:
    """Apply the saved topic model to new articles and append their clusters and components to the topic store.

    Article IDs increase monotonically, so the last processed ID is the high-water mark and each article is
    tokenised once. If the model version changes, the topic store is fully rebuilt.
    """
    spark = lexicon.sparkSession
    table = f"{store_dir}/report_topics"
    model_dir = store.get_current_folder(spark, f"{store_dir}/topic_model")
    manifest = store.read_manifest(spark, table)
    target_state = {
        "model_version": store.read_manifest(spark, f"{store_dir}/topic_model")[
            "version"
        ],
        "last_id": store.read_manifest(spark, f"{store_dir}/reports")["notes"].get(
            "last_id", 0
        ),
    }
    if manifest["notes"] == target_state:
        return
    is_same_model = (
        manifest["notes"].get("model_version") == target_state["model_version"]
    )
    first_id = manifest["notes"]["last_id"] + 1 if is_same_model else 0

    texts = (
        store.read_range(
            spark,
            f"{store_dir}/reports",
            ARTICLE_SCHEMA,
            "report_date",
            clock.FIRST_DAY,
        )
        .where(col("article_id").between(first_id, target_state["last_id"]))
        .select(
            "url",
            "article_id",
            "report_date",
            length("text").alias("text_length"),
            "period",
            "text",
        )
    )
    documents = with_ngram_words(tokenise(texts, "article_id", lexicon)).checkpoint()
    article_topics = apply_topic_model(
        documents, "article_id", spark.read.parquet(model_dir)
    )
    if is_same_model:
        store.append(article_topics, table, TOPIC_SCHEMA, target_state)
    else:
        with store.new_version(
            spark, table, replaces=manifest["partitions"], notes=target_state
        ) as version_dir:
            article_topics.hint("rebalance", "period").write.partitionBy(
                "period"
            ).parquet(version_dir)


def report_topic_store_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the store of dated article vectors and their topic clusters.

    The article store is updated first. The topic model is fitted only if none has been saved.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    with ThreadPoolExecutor() as pool:
        update_future = pool.submit(
            inheritable_thread_target(spark)(report_store_update),
            spark,
            data_dir,
            store_dir,
        )
        if not store.read_manifest(spark, f"{store_dir}/topic_model")["version"]:
            fit_topic_model(spark, data_dir, f"{store_dir}/topic_model")
    update_future.result()
    update_topic_store(spark.read.parquet(f"{data_dir}/lexicon.parquet"), store_dir)
    return store.read_current(spark, f"{store_dir}/report_topics", TOPIC_SCHEMA).drop(
        "article_id", "period"
    )


def build_daily_features(article_topics: DataFrame) -> DataFrame:
    """Build volume and topic-window features for each date in the given topic store rows."""
    articles = article_topics.withColumnRenamed("components", "vector")
    daily_volume = articles.groupBy("report_date").agg(
        F.count("*").alias("article_count"),
        F.sum("text_length").alias("text_length"),
        array(
            *[count_if(col("cluster") == cluster) for cluster in range(NUM_CLUSTERS)]
        ).alias("cluster_counts"),
    )
    pivot_exprs = [
        F.max(when(col("window_days") == days, col(metric))).alias(f"{metric}_{days}d")
        for days in WINDOW_DAYS
        for metric in WINDOW_METRICS
    ]
    metrics = window_measures(articles).groupBy("report_date").agg(*pivot_exprs)
    return daily_volume.join(metrics, "report_date").checkpoint()


def fill_missing_days(days: DataFrame, through: date | None = None) -> DataFrame:
    """Fill date gaps in the output of ``build_daily_features``, extending it to ``through`` if that is later.

    Days without reports get zero volume, velocity and anomaly counts; the other metrics are forward-filled.
    There is only one row per day, so an unpartitioned window is safe.
    """
    by_date = Window.orderBy("report_date")
    gap_end = coalesce(
        date_sub(lead("report_date").over(by_date), 1),
        greatest("report_date", lit(through)),
    )
    event_cols = [
        name
        for name in WINDOW_FEATURES
        if name.startswith(("news_velocity", "anomaly_count"))
    ]
    ffill = {
        name: last(name, ignorenulls=True).over(by_date)
        for name in WINDOW_FEATURES
        if name not in event_cols
    }
    zero_fill_cols = ["article_count", "text_length", *event_cols]
    return (
        days.withColumns(ffill | {"gap": datediff(gap_end, "report_date")})
        .withColumn("age", explode(sequence(lit(0), "gap")))
        .withColumns(
            {
                name: when(col("age") == 0, col(name))
                for name in [*zero_fill_cols, "cluster_counts"]
            }
        )
        .fillna(0, zero_fill_cols)
        .withColumn(
            "cluster_counts",
            coalesce("cluster_counts", array_repeat(lit(0), NUM_CLUSTERS)),
        )
        .select(
            date_add("report_date", "age").alias("report_date"),
            "article_count",
            *REPORT_FEATURES,
        )
    )


def refresh_recent_daily_features(
    lexicon: DataFrame, store_dir: str, start: date, through: date
) -> DataFrame:
    """Update the topic store and return the daily features from ``start`` onwards, reading only the history needed.

    A forward-filled value can be arbitrarily old, so the lookback grows until ``start`` has no null metrics or the
    full history has been read.
    """
    update_topic_store(lexicon, store_dir)
    spark = lexicon.sparkSession
    table = f"{store_dir}/report_topics"
    first_period = min(store.read_manifest(spark, table)["partitions"], default="9999")
    fill_lookback = timedelta(days=min(WINDOW_DAYS))
    while True:
        since = max(start - fill_lookback - LOOKBACK, clock.FIRST_DAY)
        features = build_daily_features(
            store.read_range(spark, table, TOPIC_SCHEMA, "report_date", since, through)
        )
        if since == clock.FIRST_DAY or since.isoformat() <= first_period:
            return fill_missing_days(features, through).where(
                col("report_date") >= start
            )

        full_window_features = features.where(
            col("report_date") >= start - fill_lookback
        )
        filled_features = fill_missing_days(full_window_features, through).where(
            col("report_date") >= start
        )
        if not filled_features.where(col("report_date") == start).dropna().isEmpty():
            return filled_features
        fill_lookback *= 8


def report_daily_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the topic store and write the daily table of report volume and topic-window features."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    features = build_daily_features(
        report_topic_store_update(spark, data_dir, store_dir)
    )
    with store.new_version(spark, f"{store_dir}/daily_reports") as version_dir:
        fill_missing_days(features).write.parquet(version_dir)
    return spark.read.parquet(version_dir)


JOBS = [report_topic_store_update, report_daily_features]
