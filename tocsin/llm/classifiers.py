"""Document classifiers for quality, toxicity and language.

Each model is fitted from aggregates or from a bounded sample of labelled rows, so it stays small regardless of
corpus size. Scoring reads the full text, uses no other features, and needs no shuffle. Every scorer returns one row
per input row, including rows with null or duplicate ids, and an empty result for empty input.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    explode,
    greatest,
    lit,
    log,
    lower,
    pandas_udf,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    signum,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    try_divide,
    unwrap_udt,
    when,
    xxhash64,
)

from tocsin.llm.text_batches import use_small_batches, hash_words
from tocsin.sources import store

# Quality: regularised quadratic discriminant analysis (Friedman, 1989)

BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "symbols": b"!#$%&*+<=>?@\\^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = [
    "words",
    "word_length",
    *BYTE_CLASSES,
    "repeated_words",
    "top_word_repeats",
    "repeated_triples",
]


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian with its prior. The covariance is factorised once, as ``cholesky @ cholesky.T``."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        mahalanobis = np.square(
            np.linalg.solve(self.cholesky, (statistics - self.mean).T)
        ).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Compute ``n_words`` and the STATISTICS features for each document.

    To bring the features closer to normal, sizes are log-transformed and ratios are arcsine-square-root transformed.
    Null text is treated as empty, and long texts are not truncated. Rows are processed independently, extra columns
    are ignored, and empty input gives an empty result.
    """
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()],
        float,
    )

    def extract_features(text: bytes, words: np.ndarray) -> np.ndarray:
        sorted_words = np.sort(words)
        word_counts = np.diff(
            np.flatnonzero(
                np.concatenate([[True], sorted_words[1:] != sorted_words[:-1], [True]])
            )
        )
        trigrams = np.sort(words[2:] + words[1:-1] * 3 + words[:-2] * 7)
        repeats = np.array(
            [
                (word_counts - 1).sum(),
                word_counts.max() - 1,
                (trigrams[1:] == trigrams[:-1]).sum(),
            ]
        )
        class_counts = class_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        ratios = np.concatenate(
            [class_counts / max(len(text), 1), repeats / max(len(words), 1)]
        )
        return np.concatenate(
            [
                np.log1p([len(words), len(text) / max(len(words), 1)]),
                np.arcsin(np.sqrt(ratios)),
            ]
        )

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            words = hash_words(batch["text"])
            statistics = list(map(extract_features, texts, words))
            n_words = list(map(len, words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "statistics": statistics,
                }
            )

    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        extract_batch_features,
        "doc_id bigint, n_words bigint, statistics array<double>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.02,
) -> tuple[Gaussian, Gaussian]:
    """Fit Gaussians for ``quality`` 0 and 1 from the moments of all labelled documents with at least one word.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and towards the diagonal of the
    overall variances by ``shrinkage``. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 0. If
    either class has no examples, both get the same density, so every text scores the smoothed prior of class 1.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    n_features = len(STATISTICS)
    features = [col("statistics")[k] for k in range(n_features)]
    moments = (
        statistics.where(col("n_words") > 0)
        .join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(
            F.count("*").alias("examples"),
            F.array(*map(avg, features)).alias("mean"),
            F.array(
                *(avg(x * y) for x, y in combinations_with_replacement(features, 2))
            ).alias("products"),
        )
        .collect()
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.triu_indices(n_features)
    for quality, n_examples, mean, products in moments:
        counts[quality], means[quality] = n_examples, mean
        covariances[quality, rows, columns] = covariances[quality, columns, rows] = (
            products
        )
        covariances[quality] -= np.outer(mean, mean)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return tuple(
            Gaussian(math.log(prior), np.zeros(n_features), np.eye(n_features))
            for prior in priors
        )

    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.maximum(
        pooled.diagonal() + priors.prod() * np.square(means[1] - means[0]), 1e-3
    )
    regularised = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * np.diag(variances)
    return tuple(map(Gaussian, np.log(priors), means, np.linalg.cholesky(regularised)))


def score_quality(statistics: DataFrame, model: tuple[Gaussian, Gaussian]) -> DataFrame:
    """Return each document's posterior probability of quality 1 as ``score``. Documents without words score 0."""
    low_quality, high_quality = model

    @pandas_udf("double")
    def predict_posterior(batch: pd.Series) -> pd.Series:
        features = np.stack(batch)
        return pd.Series(
            (
                1
                + np.tanh(
                    (
                        high_quality.log_density(features)
                        - low_quality.log_density(features)
                    )
                    / 2
                )
            )
            / 2
        )

    score = when(col("n_words") > 0, predict_posterior("statistics")).otherwise(0.0)
    return statistics.select("doc_id", score.alias("score"))


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of all documents, holding out the labels of 20% of them for evaluation."""
    use_small_batches(spark)
    store.ensure_checkpoint_dir(spark)
    is_holdout = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    statistics = compute_document_statistics(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).checkpoint()
    model = fit_quality_model(
        statistics, spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_holdout)
    )
    return score_quality(statistics, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


# Toxicity: a classifier chain (Read et al., 2011)

MIN_ODDS_RATIO = 3
# Logistic regression has converged when no gradient component exceeds this, in units of examples.
GRADIENT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, with a weight per vocabulary word and per preceding category in the chain."""

    category: str
    intercept: float
    word_weights: np.ndarray
    earlier_weights: np.ndarray


def distinct_words(text_col: str) -> Column:
    """Tokenise text into distinct lower-case letter sequences. Null text gives an empty array."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(r"\p{L}+"), 0)
    )


def sample_toxicity_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
) -> DataFrame:
    """Return ``words`` and 0/1 category labels for a hash-based sample of at most ``max_examples`` labelled documents.

    Label rows with a null in any category are dropped. Duplicate ids resolve to the maximum label and the maximum
    tokenised text. Near-duplicates with the same labels are deduplicated by a bottom-k MinHash sketch; otherwise
    every rare word in a heavily duplicated toxic text would look toxic.
    """
    store.ensure_checkpoint_dir(documents.sparkSession)
    max_labels = [
        F.max((col(category) > 0).cast("int")).alias(category)
        for category in categories
    ]
    sampled_labels = (
        labels.dropna(subset=["doc_id", *categories])
        .groupBy("doc_id")
        .agg(*max_labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # Shuffle the words as a single string, which is a third of the size of an array.
    words = split("words", " ")
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", *categories)
        .agg(F.max(array_join(distinct_words("text"), " ")).alias("words"))
        .withColumn(
            "sketch",
            F.slice(sort_array(transform(words, lambda word: xxhash64(word))), 1, 3),
        )
        .groupBy("sketch", *categories)
        .agg(F.min("words").alias("words"))
        .checkpoint()
        .select(words.alias("words"), *categories)
    )


def select_discriminative_words(
    examples: DataFrame, categories: Sequence[str]
) -> list[str]:
    """Select all words that are significantly overrepresented in at least one category, using the G-test.

    The threshold grows with the log of the number of words tested, to limit false positives. The odds ratio must also
    exceed MIN_ODDS_RATIO, which excludes common words that merely correlate with a language or with long texts.
    """
    n_examples, *n_positive = examples.agg(
        F.count("*"), *map(F.sum, categories)
    ).first()
    word_counts = (
        examples.select(explode("words").alias("word"), *categories)
        .groupBy("word")
        .agg(
            F.count("*").alias("holders"),
            *(F.sum(category).alias(category) for category in categories),
        )
        .checkpoint()
    )

    def g_statistic(category: str, positives: int) -> Column:
        base_rate = positives / n_examples
        positive_freq = col(category)
        doc_freq = col("holders")
        cells = [
            (positive_freq, doc_freq * base_rate),
            (doc_freq - positive_freq, doc_freq * (1 - base_rate)),
            (positives - positive_freq, (n_examples - doc_freq) * base_rate),
            (
                n_examples - doc_freq - positives + positive_freq,
                (n_examples - doc_freq) * (1 - base_rate),
            ),
        ]
        terms = [
            coalesce(observed * log(try_divide(observed, expected)), lit(0))
            for observed, expected in cells
        ]
        return when(
            positive_freq * (1 - base_rate)
            > MIN_ODDS_RATIO * (doc_freq - positive_freq) * base_rate,
            2 * sum(terms),
        )

    g_scores = [
        g_statistic(category, count)
        for category, count in zip(categories, n_positive, strict=True)
        if count
    ]
    if not g_scores:
        return []
    scored_words = word_counts.select(
        "word", greatest(lit(0), *g_scores).alias("evidence")
    )
    significant = scored_words.where(
        col("evidence") > math.log(1 + word_counts.count())
    )
    return sorted(row.word for row in significant.collect())


def with_vocabulary_indices(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``hits``, the vocabulary indices of each row's ``words``. Out-of-vocabulary words are ignored."""
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="hits"
    )
    return vectoriser.transform(df).withColumn("hits", unwrap_udt("hits")["indices"])


def solve_newton_step(
    entries: Sequence[np.ndarray],
    curvature: np.ndarray,
    gradient: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve for the Newton step by Hessian-free preconditioned conjugate gradients, to a relative residual of 0.1.

    Rows with near-certain predictions have negligible curvature, so they contribute only to the gradient.
    """
    is_active = curvature[entries[0]] > 1e-5
    rows, columns, values = (array[is_active] for array in entries)
    values = values * np.sqrt(curvature[rows])
    diagonal = np.bincount(columns, values**2, len(gradient)) + penalty
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = residual / diagonal
    rho = residual @ (residual / diagonal)
    while residual @ residual > 0.01 * (gradient @ gradient):
        row_products = np.bincount(rows, values * direction[columns], len(curvature))
        hessian_product = (
            np.bincount(columns, values * row_products[rows], len(gradient))
            + penalty * direction
        )
        step_size = rho / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    return step


def fit_logistic(
    entries: tuple[np.ndarray, ...],
    n_features: int,
    labels: np.ndarray,
    counts: np.ndarray,
    penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised logistic regression on sparse (row, column, value) entries.

    Return the coefficients and each row's predicted probability. ``counts`` holds sample weights, which may be zero.
    Uses a truncated Newton method with backtracking line search, run until convergence.
    """
    rows, columns, values = entries = (
        entries[0].astype(np.intp),
        entries[1].astype(np.intp),
        entries[2],
    )
    weights = np.zeros(n_features)
    step = np.zeros(n_features)
    loss = math.inf
    while True:
        trial_weights = weights + step
        logits = np.bincount(rows, values * trial_weights[columns], len(labels))
        trial_loss = (
            counts @ np.logaddexp(0, (1 - 2 * labels) * logits)
            + penalty * trial_weights @ trial_weights / 2
        )
        if trial_loss > loss * (1 + 1e-12):
            step /= 2
            continue
        weights = trial_weights
        loss = trial_loss
        probabilities = (1 + np.tanh(logits / 2)) / 2
        gradient = (
            np.bincount(
                columns, values * (counts * (probabilities - labels))[rows], n_features
            )
            + penalty * weights
        )
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            return weights, probabilities
        step = solve_newton_step(
            entries, counts * probabilities * (1 - probabilities), gradient, penalty
        )


def group_cooccurring_words(
    examples: DataFrame, label_col: str, max_groups: int
) -> list[list[str]]:
    """Cluster a label's discriminative words into at most ``max_groups`` groups by co-occurrence in positive examples.

    Seeds are chosen greedily: each is the most frequent word among the examples that contain no earlier seed. Every
    other word is assigned to the seed with the highest cosine similarity.
    """
    if not (vocabulary := select_discriminative_words(examples, [label_col])):
        return []
    hits = (
        with_vocabulary_indices(examples.where(col(label_col) == 1), vocabulary)
        .select("hits")
        .toArrow()
        .combine_chunks()[0]
    )
    row_ids = pc.list_parent_indices(hits).to_numpy()
    word_ids = pc.list_flatten(hits).to_numpy()
    seeds = []
    similarities = []
    is_uncovered = np.ones(len(word_ids), bool)
    while len(seeds) < max_groups and is_uncovered.any():
        seeds.append(np.bincount(word_ids[is_uncovered]).argmax())
        seed_rows = row_ids[word_ids == seeds[-1]]
        in_seed_row = np.isin(row_ids, seed_rows)
        similarities.append(
            np.bincount(word_ids[in_seed_row], minlength=len(vocabulary))
            / math.sqrt(len(seed_rows))
        )
        is_uncovered &= ~in_seed_row
    assignments = np.argmax(similarities, axis=0)
    assignments[seeds] = -1
    return [
        [vocabulary[i] for i in (seed, *np.flatnonzero(assignments == group))]
        for group, seed in enumerate(seeds)
    ]


def fit_toxicity_chain(
    examples: DataFrame,
    categories: Sequence[str],
    known_words: Sequence[str] = (),
    n_folds: int = 3,
) -> tuple[list[str], list[CategoryClassifier]]:
    """Fit a vocabulary and one logistic model per category, using preceding categories' probabilities as features.

    Models are overconfident on their own training rows, so later classifiers train on out-of-fold probabilities,
    which match the quality of those seen at inference. A category with no positive examples gets probability 0.

    ``examples`` is the bounded sample from ``sample_toxicity_examples``. Most contain few or no vocabulary words, so
    they are aggregated into a small table of feature patterns, on which each driver-side fit is faster than a Spark job.
    """
    vocabulary = sorted(
        {*known_words, *select_discriminative_words(examples, categories)}
    ) or [""]
    patterns = (
        with_vocabulary_indices(examples, vocabulary)
        .groupBy(
            "hits", pmod(xxhash64("words"), lit(n_folds)).alias("fold"), *categories
        )
        .count()
        .toArrow()
        .combine_chunks()
    )
    counts = patterns["count"].to_numpy()
    fold_ids = patterns["fold"].to_numpy()
    row_ids = np.arange(len(patterns))
    rows = pc.list_parent_indices(patterns["hits"]).to_numpy()
    columns = pc.list_flatten(patterns["hits"]).to_numpy()
    entries = rows, columns, np.ones(len(rows))

    # Append dense columns after the word features: ones for the intercept, then each preceding category's probability.
    chain = []
    n_words = len(vocabulary)
    dense_column = np.ones(len(patterns))
    for n_features, category in enumerate(categories, start=n_words + 1):
        new_entries = row_ids, np.full(len(patterns), n_features - 1), dense_column
        entries = tuple(map(np.concatenate, zip(entries, new_entries, strict=True)))
        labels = patterns[category].to_numpy()
        weights, _ = fit_logistic(entries, n_features, labels, counts)
        intercept = weights[n_words] if labels.any() else -math.inf
        chain.append(
            CategoryClassifier(
                category, float(intercept), weights[:n_words], weights[n_words + 1 :]
            )
        )

        dense_column = np.zeros(len(patterns))
        if labels.any() and category != categories[-1]:
            for fold in range(n_folds):
                is_holdout = fold_ids == fold
                dense_column[is_holdout] = fit_logistic(
                    entries, n_features, labels, counts * ~is_holdout
                )[1][is_holdout]
    return vocabulary, chain


def score_toxicity(
    documents: DataFrame, vocabulary: list[str], chain: list[CategoryClassifier]
) -> DataFrame:
    """Predict ``p_<category>`` for every classifier in the chain from each document's full, untruncated text.

    Null and empty texts score the same as texts with no vocabulary words. Extra columns are ignored.
    """

    def sum_word_weights(weights: Column) -> Column:
        return aggregate("hits", lit(0.0), lambda acc, word_id: acc + weights[word_id])

    scored = with_vocabulary_indices(
        documents.select("doc_id", distinct_words("text").alias("words")), vocabulary
    )
    score_cols = []
    for model in chain:
        logit = model.intercept + sum_word_weights(lit(model.word_weights))
        logit += sum(
            float(weight) * col(name)
            for weight, name in zip(model.earlier_weights, score_cols, strict=True)
        )
        score_cols.append(f"p_{model.category}")
        scored = scored.withColumn(score_cols[-1], (1 + tanh(logit / 2)) / 2)
    return scored.select("doc_id", *score_cols)


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, kinds: int = 3
) -> DataFrame:
    """Score all documents for ``kinds`` toxicity subtypes, then for overall toxicity from those scores and the words.

    The labels are only toxic or non-toxic, so subtypes come from ``group_cooccurring_words`` on the toxic examples.
    A toxic example belongs to every subtype it shares a word with. ``kind_words`` lists each subtype's seed word. If
    there are fewer groups than ``kinds``, the remaining subtypes have probability 0.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    examples = sample_toxicity_examples(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet"), ["toxic"]
    )
    groups = group_cooccurring_words(examples, "toxic", kinds)
    subtype_labels = {}
    for subtype_id, words in zip_longest(range(1, kinds + 1), groups, fillvalue=[]):
        has_word = arrays_overlap("words", lit(words).cast("array<string>"))
        subtype_labels[f"kind_{subtype_id}"] = col("toxic") * has_word.cast("int")
    vocabulary, chain = fit_toxicity_chain(
        examples.withColumns(subtype_labels), [*subtype_labels, "toxic"]
    )
    return score_toxicity(documents, vocabulary, chain).select(
        "doc_id",
        (col("p_toxic") >= threshold).alias("toxic"),
        col("p_toxic").alias("score"),
        *(f"p_{category}" for category in subtype_labels),
        lit(", ".join(words[0] for words in groups)).alias("kind_words"),
    )


# Language: error-correcting output codes with loss-weighted decoding (Escalera, Pujol and Radeva, 2010)

UNDETERMINED = "und"
NGRAM_HASH_BITS = 17
NGRAM_HASH_MULTIPLIER = np.uint32(2654435761)
CHUNK_BYTES = 1 << 16
# Non-letter ASCII bytes are word separators. Non-ASCII bytes belong to multi-byte characters and are preserved.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all byte 2-, 3- and 4-grams of a text's lower-case words, one chunk at a time."""
    words = text.lower().encode(errors="replace").translate(LETTERS_ONLY).split()
    data = np.frombuffer(b" ".join([b"", *words, b" "]), np.uint8)
    for start in range(0, len(data) - 3, CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + 3].astype(np.uint32)
        bigrams = chunk[:-3] << 8 | chunk[1:-2]
        trigrams = bigrams << 8 | chunk[2:-1]
        yield np.concatenate(
            [bigrams, trigrams, trigrams << 8 | chunk[3:]]
        ) * NGRAM_HASH_MULTIPLIER >> (32 - NGRAM_HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    ``codewords`` and ``loss_weights`` are indexed by (language, bit), and ``gram_weights`` by (hash bucket, bit).
    """

    languages: list[str]
    codewords: np.ndarray
    gram_weights: np.ndarray
    loss_weights: np.ndarray
    usual_leads: np.ndarray

    def predict_bits(self, texts: pd.Series) -> np.ndarray:
        """Return each binary classifier's output in [-1, 1] per text. Texts with few n-grams give outputs near 0."""
        scores = np.zeros((len(texts), self.codewords.shape[1]))
        for row, text in zip(scores, texts.fillna(""), strict=True):
            smoothed_count = 20
            for buckets in hash_ngrams(text):
                row += np.ones(len(buckets), np.float32) @ self.gram_weights.take(
                    buckets, axis=0
                )
                smoothed_count += len(buckets)
            row /= smoothed_count
        return np.tanh(scores)

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest codeword by weighted linear loss, and its margin over the runner-up."""
        losses = (1 - bits @ (self.loss_weights * self.codewords).T) / 2
        sorted_losses = np.sort(np.column_stack([losses, np.ones(len(bits))]), axis=1)
        return losses.argmin(axis=1), sorted_losses[:, 1] - sorted_losses[:, 0]


def build_language_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 codeword per language: an exhaustive code for up to six, otherwise the best of 200 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2 ** max(n_languages - 1, 0)))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1, -1], (n_languages, 1)), n_bits)
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(200)]
    return min(candidates, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


def fit_language_model(
    labelled: DataFrame, examples_per_language: int = 10_000
) -> LanguageModel:
    """Fit on ``text`` and non-null ``lang``, hash-sampling about ``examples_per_language`` rows per language.

    Each code bit splits the languages into two sets and has a naive Bayes classifier between them, with all languages
    weighted equally. A bit's loss weight for a language is proportional to its accuracy on that language's examples.
    Texts are deduplicated. With no examples, the model's only language is ``und``.
    """
    spark = labelled.sparkSession
    store.ensure_checkpoint_dir(spark)
    labelled = labelled.select("lang", "text").where(col("lang").isNotNull())
    rates = (
        labelled.groupBy("lang")
        .agg((examples_per_language / F.count("*")).alias("rate"))
        .collect()
    )
    rate = create_map(*(lit(value) for row in rates for value in row)).cast(
        "map<string,double>"
    )[col("lang")]
    is_sampled = pmod(xxhash64("text"), lit(1 << 40)) < rate * (1 << 40)
    examples = (
        labelled.where(is_sampled & col("text").rlike(r"\p{L}")).distinct().checkpoint()
    )

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = defaultdict(lambda: np.zeros(1 << NGRAM_HASH_BITS, np.int64))
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"], strict=True):
                for buckets in hash_ngrams(text):
                    np.add.at(counts[language], buckets, 1)
        for language, histogram in counts.items():
            yield pd.DataFrame(
                {
                    "lang": language,
                    "bucket": np.flatnonzero(histogram),
                    "grams": histogram[histogram > 0],
                }
            )

    partial_counts = examples.mapInPandas(
        count_ngrams, "lang string, bucket bigint, grams bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
        .to_pandas()
    )
    languages = sorted(set(counts["lang"])) or [UNDETERMINED]
    frequencies = np.zeros((1 << NGRAM_HASH_BITS, len(languages)))
    frequencies[counts["bucket"], pd.Categorical(counts["lang"], languages).codes] = (
        counts["grams"]
    )
    frequencies = frequencies / np.maximum(frequencies.sum(axis=0), 1) + 0.1 / (
        1 << NGRAM_HASH_BITS
    )

    codewords = build_language_codewords(len(languages))
    if len(languages) == 1:
        gram_weights = np.ones_like(frequencies)
    else:
        pos_freq, neg_freq = (
            frequencies @ (mask / mask.sum(axis=0))
            for mask in (codewords > 0, codewords < 0)
        )
        gram_weights = np.log(pos_freq / neg_freq)
        # Normalise the bits to a common scale, so a mix of two languages is equally ambiguous however similar they are.
        gram_weights /= np.maximum(
            np.abs(frequencies.T @ gram_weights).mean(axis=0), 1e-9
        )
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    model = LanguageModel(
        languages,
        codewords,
        gram_weights.astype(np.float32),
        uniform_weights,
        np.ones(len(languages)),
    )
    if len(languages) == 1:
        return model

    # Broadcast only the fields: an instance cannot be unpickled on executors that do not have this package installed.
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @pandas_udf("array<double>")
    def predict_bits_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(
            list(LanguageModel(**broadcast_model.value).predict_bits(texts))
        )

    bit_stats = (
        examples.select(
            "lang", posexplode_outer(predict_bits_udf("text")).alias("bit", "output")
        )
        .groupBy("lang", "bit")
        .agg(avg("output").alias("mean"), avg(signum("output")).alias("vote"))
        .toArrow()
        .to_pandas()
        .pivot(index="lang", columns="bit")
        .loc[languages]
    )
    accuracy = (1 + bit_stats["vote"].to_numpy() * codewords) / 2 + 1e-6
    model = replace(model, loss_weights=accuracy / accuracy.sum(axis=1, keepdims=True))
    return replace(
        model,
        usual_leads=np.maximum(model.decode(bit_stats["mean"].to_numpy())[1], 1e-6),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return each input row as a ``document`` struct, with ``lang_pred``, ``score`` and an ``ambiguous`` flag.

    The score, in [0, 1], is the nearest codeword's margin relative to that language's typical margin. It is low for
    mixed-language and very short texts, and scores below ``min_score`` are flagged as ambiguous. Ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with score 0.
    Texts are not truncated, rows are processed independently, and extra columns are preserved in ``document``.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @pandas_udf("lang_pred string, score double")
    def predict_language(texts: pd.Series) -> pd.DataFrame:
        local_model = LanguageModel(**broadcast_model.value)
        language_ids, margins = local_model.decode(local_model.predict_bits(texts))
        score = np.minimum(margins / local_model.usual_leads[language_ids], 1)
        return pd.DataFrame(
            {
                "lang_pred": np.array(local_model.languages, object)[language_ids],
                "score": score,
            }
        )

    has_letter = col("document.text").rlike(r"\p{L}")
    return (
        documents.select(
            struct("*").alias("document"), predict_language("text").alias("nearest")
        )
        .select(
            "document",
            when(has_letter, col("nearest.lang_pred"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(has_letter, col("nearest.score")).otherwise(0.0).alias("score"),
        )
        .withColumn("ambiguous", col("score") < min_score)
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out 25% of them from training for evaluation."""
    use_small_batches(spark)
    is_holdout = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(documents.where(~is_holdout))
    return identify_languages(
        documents.select("doc_id", is_holdout.alias("held_out"), "text"), model
    ).select("document.doc_id", "document.held_out", "lang_pred", "score", "ambiguous")
