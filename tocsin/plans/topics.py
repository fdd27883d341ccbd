"""Topic modelling for reports: tokenisation, n-gram TF-IDF, k-means clustering and PCA.

An n-gram enters the vocabulary only if it occurs in at least 5% of the reports, so the vocabulary size is at most
20 times the average number of n-grams per report. The vocabulary and the model therefore do not grow with the corpus.
"""

import logging
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_union,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    flatten,
    from_json,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tocsin.functions import clock
from tocsin.models.components import as_lists, as_matrix, principal_components
from tocsin.models.tsne import USUAL_LAYOUT, Layout, embed
from tocsin.operators.words import apply_lexicon, explode_ngrams
from tocsin.plans.reports import parse_publication_date
from tocsin.sources import store

log = logging.getLogger(__name__)

# Document frequency bounds for vocabulary terms, as a percentage of the reports.
MIN_PERCENT, MAX_PERCENT = 5, 95
# Number of reports excluded from model fitting at each end of the length distribution.
NUM_LENGTH_OUTLIERS = 5
NUM_CLUSTERS = 10
EXPLAINED_VARIANCE_RATIO = 0.95
SEED = 42

MAX_BROADCAST_TERMS = 1_000_000
# A task holds the distinct n-grams of its documents, which number at most twice their word count.
WORDS_PER_TASK = 2_000_000
PHRASE_BUCKETS = 1 << 18
# K-means samples its initial centres per partition, so this affects the fitted model just as the seed does.
ARTICLES_PER_PARTITION = 20_000
# Each task projects a block of articles onto a slice of the components.
ARTICLES_PER_BLOCK = 20_000
COMPONENTS_PER_SLICE = 256
# Long articles have thousands of term weights each, so block size is also limited by the total number of weights.
WEIGHTS_PER_BLOCK = 4_000_000


# Tokenisation


def tokenise(texts: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` with lower-case, lemmatised alphabetic ``tokens``, removing stop words."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() < parallelism:
        texts = texts.repartition(parallelism, key)
    tokenised = texts.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    ).drop("text")
    return apply_lexicon(
        tokenised, [key], lexicon, "report_stop", lemmatise=True
    ).withColumnRenamed("words", "tokens")


def report_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert report texts to lower-case, lemmatised tokens without stop words."""
    archive = spark.read.parquet(f"{data_dir}/report_articles.parquet")
    lexicon = spark.read.parquet(f"{data_dir}/lexicon.parquet")
    texts = (
        archive.withColumn("report_date", parse_publication_date(col("published")))
        .filter((col("report_date") >= clock.FIRST_DAY) & col("text").isNotNull())
        .select("item_no", "report_date", length("text").alias("text_length"), "text")
    )
    return tokenise(texts, "item_no", lexicon)


def report_top_words(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """List the most frequent words in the reports."""
    sort_order = [desc("occurrences"), asc("word")]
    return (
        report_tokens(spark, data_dir)
        .select(explode_outer("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count("word").alias("occurrences"))
        .filter(col("occurrences") > 0)
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
    )


def build_training_corpus(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Drop length outliers and deduplicate reports by token sequence, keeping the earliest publication.

    Returns the given columns plus ``copies``, the number of reports with that sequence. Sequences are grouped by
    SHA-256 digest, which keeps the grouping key short regardless of text length.
    """
    text_lengths = reports.select("text_length", "item_no")
    shortest = text_lengths.orderBy("text_length", "item_no").take(NUM_LENGTH_OUTLIERS)
    longest = text_lengths.orderBy(desc("text_length"), desc("item_no")).take(
        NUM_LENGTH_OUTLIERS
    )
    first_published = min_by(struct(*columns), struct("report_date", "item_no"))
    return (
        reports.filter(
            ~col("item_no").isin([row.item_no for row in shortest + longest])
        )
        .groupBy(sha2(array_join("tokens", " "), 256))
        .agg(first_published.alias("first"), F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def report_corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the articles used to train the topic model."""
    return build_training_corpus(
        report_tokens(spark, data_dir), ["item_no", "report_date", "text_length"]
    )


# N-gram TF-IDF


def with_ngram_words(reports: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the ``words`` used to build n-grams, dropping single-letter tokens."""
    return reports.withColumn(
        "words", F.filter("tokens", lambda token: length(token) > 1)
    ).drop("tokens")


def estimate_ngram_partitions(documents: DataFrame) -> int:
    """Estimate the partitions needed for n-grams from the word count. Spark would use the compressed text size."""
    return math.ceil(
        (documents.agg(F.sum(size("words"))).first()[0] or 0) / WORDS_PER_TASK
    )


def fit_vocabulary(
    documents: DataFrame, min_percent: int = MIN_PERCENT, max_percent: int = MAX_PERCENT
) -> DataFrame:
    """Return the n-grams within the document frequency bounds, as ``term``, ``df`` and smoothed ``idf``.

    N-grams are deduplicated within each document's row, so only partial counts are shuffled. Most n-grams are
    rare, so they are first counted in a fixed number of hash buckets. A bucket's count is an upper bound for each of
    its n-grams, so only n-grams in frequent buckets need an exact count.
    MLlib's ``IDF`` is unsuitable because it gives zero weight to a term that occurs in every document.
    """

    def extend_ngrams(prefixes: Column, n: int) -> Column:
        next_words = F.slice("words", n, size("words"))
        return zip_with(
            prefixes, next_words, lambda prefix, word: concat(prefix, lit(" "), word)
        )

    store.ensure_checkpoint_dir(documents.sparkSession)
    num_docs = documents.count()
    if (
        num_partitions := estimate_ngram_partitions(documents)
    ) > documents.rdd.getNumPartitions():
        documents = documents.select("words").repartition(num_partitions)
    ngrams = (
        documents.withColumn("pairs", extend_ngrams(col("words"), 2))
        .select(
            explode(array_union("pairs", extend_ngrams(col("pairs"), 3))).alias("term")
        )
        .filter(col("term").isNotNull())
        .withColumn("bucket", pmod(F.hash("term"), lit(PHRASE_BUCKETS)))
    )
    # At most one row per bucket, so this is small enough to broadcast.
    freq_buckets = (
        ngrams.groupBy("bucket")
        .count()
        .filter(100 * col("count") >= min_percent * num_docs)
        .checkpoint()
    )
    return (
        ngrams.join(broadcast(freq_buckets.select("bucket")), "bucket", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
        .filter(
            (100 * col("df")).between(min_percent * num_docs, max_percent * num_docs)
        )
        .withColumn("idf", F.log((1 + num_docs) / (1 + col("df"))) + 1)
    )


def compute_term_frequencies(
    documents: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Compute ``tf`` per document and vocabulary term, keeping the vocabulary's columns.

    Documents are repartitioned by key before being exploded. Counting terms and any later per-document operations
    then avoid shuffling the far more numerous n-gram rows.
    """
    if vocabulary.count() <= MAX_BROADCAST_TERMS:
        vocabulary = broadcast(vocabulary)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        documents.rdd.getNumPartitions(),
        parallelism,
        estimate_ngram_partitions(documents),
    )
    return (
        explode_ngrams(documents.repartition(num_partitions, key), key, sizes=[2, 3])
        .join(vocabulary, "term")
        .groupBy(key, *vocabulary.columns)
        .agg(F.count("*").alias("tf"))
    )


def report_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each report's bigrams and trigrams."""
    store.ensure_checkpoint_dir(spark)
    documents = (
        with_ngram_words(report_tokens(spark, data_dir))
        .select("item_no", "words")
        .checkpoint()
    )
    vocabulary = fit_vocabulary(documents).checkpoint()
    raw_weight = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("item_no")))
    return compute_term_frequencies(documents, "item_no", vocabulary).select(
        "item_no", "term", "tf", "df", (raw_weight / l2_norm).alias("weight")
    )


def report_ngram_extremes(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the report n-grams with the highest and lowest total TF-IDF weight."""
    totals = (
        report_tfidf(spark, data_dir)
        .groupBy("term")
        .agg(F.round(F.sum("weight"), 6).alias("total_weight"))
    )
    sort_key = when(col("side") == "top", -col("total_weight")).otherwise(
        col("total_weight")
    )
    return (
        totals.withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("side").orderBy(sort_key, "term")),
        )
        .filter(col("place") <= count)
        .select("side", "place", "term", "total_weight")
    )


# Topic model


def compute_tfidf_vectors(
    documents: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Replace ``words`` with a sparse unit vector of ``indices`` and ``weights``; both are empty if no term matches."""
    entry = struct("term_index", (col("tf") * col("idf")).alias("weight"))
    l2_norm = sqrt(
        aggregate("entries.weight", lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    raw_vectors = (
        compute_term_frequencies(documents, key, vocabulary)
        .groupBy(key)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn("length", l2_norm)
    )
    normalised_weights = transform(
        "entries.weight", lambda weight: weight / col("length")
    )
    return (
        documents.drop("words")
        .join(raw_vectors, key, "left")
        .withColumn("indices", coalesce("entries.term_index", array()))
        .withColumn("weights", coalesce(normalised_weights, array()))
        .drop("entries", "length")
    )


def cluster_centres(
    vectors: DataFrame, width: int, rows_per_partition: int = ARTICLES_PER_PARTITION
) -> np.ndarray:
    """Return k-means centres, one per column. Partitioning by key makes them reproducible on any Spark cluster."""
    # Parsing JSON is the only way for Spark to build sparse MLlib vectors without a Python call per row.
    sparse = struct(
        lit(0).alias("type"),
        lit(width).alias("size"),
        "indices",
        col("weights").alias("values"),
    )
    parsed = from_json(
        to_json(struct(sparse.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    num_partitions = max(1, math.ceil(vectors.count() / rows_per_partition))
    features = (
        vectors.repartition(num_partitions, "item_no")
        .sortWithinPartitions("item_no")
        .select(parsed.features.alias("features"))
        .checkpoint()
    )
    return np.array(
        KMeans(k=NUM_CLUSTERS, seed=SEED, maxIter=300).fit(features).clusterCenters()
    ).T


def fit_topic_model(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Fit IDF weights, k-means and PCA on the archive, and return the training documents.

    The model is saved as a single table with one row per term.
    """
    store.ensure_checkpoint_dir(spark)
    corpus = build_training_corpus(
        report_tokens(spark, data_dir), ["item_no", "report_date", "tokens"]
    )
    documents = with_ngram_words(corpus).drop("copies").checkpoint()

    vocabulary = (
        fit_vocabulary(documents).select("term", "idf").toArrow().sort_by("term")
    )
    vocab_size = vocabulary.num_rows
    if not vocab_size:
        raise ValueError("There are too few distinct reports to fit topics on.")
    vocabulary = vocabulary.append_column(
        "term_index", pa.array(range(vocab_size), pa.int32())
    )
    vectors = compute_tfidf_vectors(
        documents, "item_no", spark.createDataFrame(vocabulary)
    ).checkpoint()

    with ThreadPoolExecutor() as pool:
        centres = pool.submit(
            inheritable_thread_target(spark)(cluster_centres), vectors, vocab_size
        )
        components = principal_components(
            vectors, vocab_size, EXPLAINED_VARIANCE_RATIO, SEED
        )
    model = spark.createDataFrame(
        vocabulary.append_column("centres", as_lists(centres.result()))
    ).hint("shuffle_hash")
    with store.new_version(spark, table) as version_dir:
        model.join(components, "term_index").write.parquet(version_dir)
    return documents


def estimate_block_count(vectors: DataFrame) -> int:
    """Estimate how many blocks to split the TF-IDF vectors into so each fits in a task, even with long articles."""
    num_articles, num_weights = vectors.agg(
        F.count("*"), F.sum(size("indices"))
    ).first()
    return max(
        1,
        math.ceil(num_articles / ARTICLES_PER_BLOCK),
        math.ceil((num_weights or 0) / WEIGHTS_PER_BLOCK),
    )


def apply_topic_model(documents: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Replace each document's ``words`` with its nearest ``cluster`` and its PCA ``components``.

    The nearest centre c maximises dot(x, c) - |c|^2 / 2, so one matrix product gives both results. The model is not
    broadcast: each block of documents is joined with the model rows for its terms, one column slice at a time.
    """
    centres = array_to_vector("centres")
    mean_loadings = transform("loadings", lambda x: x * col("mean"))
    norms, pca_mean = model.agg(
        Summarizer.normL2(centres), Summarizer.sum(array_to_vector(mean_loadings))
    ).first()
    bias = -np.concatenate([norms.toArray() ** 2 / 2, pca_mean.toArray()])
    slice_size = COMPONENTS_PER_SLICE

    vectors = compute_tfidf_vectors(
        documents, key, model.select("term", "term_index", "idf")
    ).checkpoint()
    block_id = pmod(xxhash64(key), lit(estimate_block_count(vectors))).alias("block")
    slice_start = explode(lit(list(range(0, len(bias), slice_size)))).alias("first")
    term_rows = (
        vectors.select(block_id, explode("indices").alias("term_index"))
        .distinct()
        .join(
            model.select(
                "term_index", concat("centres", "loadings").alias("values"), slice_start
            ),
            "term_index",
        )
        .withColumn("values", F.slice("values", col("first") + 1, slice_size))
    )

    def project(articles: pa.Table, terms: pa.Table) -> pa.Table:
        start = articles["first"][0].as_py()
        terms = terms.sort_by("term_index")
        projections = np.tile(bias[start : start + slice_size], (len(articles), 1))
        if len(terms):
            term_indices = terms["term_index"].to_numpy()
            matrix = as_matrix(terms["values"].combine_chunks())
            # Process one row at a time so that identical documents get bitwise-identical results.
            rows = zip(
                projections,
                articles["indices"].to_numpy(),
                articles["weights"].to_numpy(),
                strict=True,
            )
            for projection, indices, weights in rows:
                projection += (
                    weights[:, None] * matrix[np.searchsorted(term_indices, indices)]
                ).sum(axis=0)
        return articles.select([key, "first"]).append_column(
            "sums", as_lists(projections)
        )

    projected = (
        vectors.select(key, block_id, "indices", "weights", slice_start)
        .groupBy("block", "first")
        .cogroup(term_rows.groupBy("block", "first"))
        .applyInArrow(
            project,
            f"{key} {vectors.schema[key].dataType.simpleString()}, first int, sums array<double>",
        )
        .groupBy(key)
        .agg(
            flatten(sort_array(collect_list(struct("first", "sums")))["sums"]).alias(
                "projected"
            )
        )
    )
    cluster_scores = F.slice("projected", 1, len(norms))
    return (
        vectors.join(projected.hint("merge"), key)
        .withColumn(
            "cluster",
            (array_position(cluster_scores, array_max(cluster_scores)) - 1).cast("int"),
        )
        .withColumn("components", F.slice("projected", len(norms) + 1, len(pca_mean)))
        .drop("indices", "weights", "projected")
    )


def report_topic_fit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save the topic model, then use the saved model to get each training article's cluster and components."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    documents = fit_topic_model(spark, data_dir, f"{store_dir}/topic_model")
    model = spark.read.parquet(
        store.get_current_folder(spark, f"{store_dir}/topic_model")
    )
    topics = apply_topic_model(documents, "item_no", model).checkpoint()
    log.info(
        "Report topics: the cluster sizes are %s.",
        dict(sorted(topics.groupBy("cluster").count().collect())),
    )
    return topics


def report_topic_map(
    spark: SparkSession, data_dir: str, layout: Layout = USUAL_LAYOUT
) -> DataFrame:
    """Embed the training articles in 2D with t-SNE for visual inspection of their topic clusters.

    The embedding uses only the TF-IDF weights, so it is computed independently of the cluster assignments.
    """
    table = f"{store.create_scratch_dir(spark)}/topic_model"
    documents = fit_topic_model(spark, data_dir, table)
    model = spark.read.parquet(store.get_current_folder(spark, table))
    vectors = compute_tfidf_vectors(
        documents.select("item_no", "words"),
        "item_no",
        model.select("term", "term_index", "idf"),
    )
    articles = apply_topic_model(documents, "item_no", model).join(vectors, "item_no")
    return embed(articles, "item_no", layout).select(
        "item_no", "report_date", "cluster", "x", "y"
    )


JOBS = [
    report_tokens,
    report_top_words,
    report_corpus_prepare,
    report_tfidf,
    report_ngram_extremes,
    report_topic_fit,
    report_topic_map,
]
