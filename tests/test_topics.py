import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import date_from_unix_date, unix_date, xxhash64

from tests import by_hand
from tests.made_up import with_row_numbers
from tests.support import assert_same_rows, table
from tocsin.plans import topic_windows, topics
from tocsin.sources import store

START_DATE = date(2024, 1, 1)


def generate_articles():
    """Generate three months of frequent reports, then isolated ones, so some metrics are filled across long gaps."""
    rng = random.Random(15)
    topic_words = [
        ["river", "bridge", "ford"],
        ["rail", "depot", "fuel"],
        ["coast", "port", "fleet", "river"],
    ]
    texts = [
        " ".join(rng.choices(rng.choice(topic_words), k=rng.randrange(8, 30)))
        for _ in range(80)
    ]
    texts += [texts[0], "unheard of words " * 6, "", *texts[1:5]]
    days = [rng.randrange(90) for _ in texts[4:]] + [200, 330, 400, 401]
    return [
        (START_DATE + timedelta(days=day), text)
        for day, text in zip(days, texts, strict=True)
    ]


ARTICLES = generate_articles()


def count_ngrams(text):
    words = text.split()
    return Counter(
        " ".join(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1)
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_topic_store_update_is_incremental_and_matches_fit(
    spark, sample, tmp_path, monkeypatch
):
    for name in ("report_articles", "lexicon"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    (tmp_path / "report_pages.parquet").mkdir()
    store_dir = str(tmp_path / "store")
    tokenised_counts = []
    fitted_df = topics.report_topic_fit(spark, sample, store_dir)

    def tokenise_spy(texts_df, *args):
        tokenised_counts.append(texts_df.count())
        return topics.tokenise(texts_df, *args)

    monkeypatch.setattr(topic_windows, "tokenise", tokenise_spy)
    updated_dfs = [
        topic_windows.report_topic_store_update(spark, input_dir, store_dir)
        for input_dir in (str(tmp_path), sample, sample)
    ]
    archive_count, full_count, rerun_count = (df.count() for df in updated_dfs)
    assert 0 < archive_count < full_count == rerun_count and tokenised_counts == [
        archive_count,
        full_count - archive_count,
    ]
    join_keys = ["report_date", "cluster", "components"]
    assert (
        fitted_df.join(updated_dfs[-1], join_keys, "left_semi").count()
        > 0.9 * fitted_df.count()
    )


def test_cluster_centres_are_independent_of_partitioning(spark):
    vectors_df = to_sparse_rows(spark, make_skewed_matrix(90, 12)).withColumn(
        "item_no", xxhash64("weights")
    )
    centres_a, centres_b = (
        topics.cluster_centres(
            vectors_df.repartition(num_partitions), 12, rows_per_partition=30
        )
        for num_partitions in (2, 4)
    )
    assert centres_a == pytest.approx(centres_b)


def test_vocabulary_filters_by_document_frequency_not_term_frequency(spark):
    texts = ["a b c b c d", "a b c d", "a b c x x x x x", "a b"]
    documents_df = table(
        spark,
        with_row_numbers([(text.split(),) for text in texts]),
        "item_no bigint, words array<string>",
    )
    vocabulary_df = topics.fit_vocabulary(documents_df, min_percent=50, max_percent=75)
    counts_df = topics.compute_term_frequencies(documents_df, "item_no", vocabulary_df)
    common_idf = math.log(5 / 4) + 1
    rare_idf = math.log(5 / 3) + 1
    assert_same_rows(
        vocabulary_df,
        [
            ("b c", 3, common_idf),
            ("a b c", 3, common_idf),
            ("c d", 2, rare_idf),
            ("b c d", 2, rare_idf),
        ],
    )
    assert_same_rows(
        counts_df.filter(counts_df.term == "b c").select("item_no", "tf"),
        [(1, 2), (2, 1), (3, 1)],
    )


def to_sparse_rows(spark, matrix):
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    return table(spark, rows, "indices array<int>, weights array<double>")


def make_skewed_matrix(num_rows, num_cols):
    rng = np.random.default_rng(14)
    matrix = (
        rng.random((num_rows, num_cols))
        * (rng.random((num_rows, num_cols)) < 0.5)
        * 0.7 ** np.arange(num_cols)
    )
    matrix[0] = 0
    return matrix


def apply_window_metrics(spark, metrics_fn, articles):
    """Apply ``metrics_fn`` to the articles, with input and output dates expressed as epoch days."""
    articles_df = table(spark, articles, "day int, cluster int, vector array<double>")
    metrics_df = metrics_fn(
        articles_df.withColumn("report_date", date_from_unix_date("day"))
    )
    return metrics_df.withColumn("report_date", unix_date("report_date"))


@pytest.fixture
def articles():
    rng = np.random.default_rng(8)
    days = [*rng.integers(45, size=60), *[20] * 40]
    rows = [(int(day), int(rng.integers(10)), list(rng.normal(size=3))) for day in days]
    cancelling_rows = [
        (200, 0, [1.0, 2.0, 0.0]),
        (200, 1, [-1.0, -2.0, 0.0]),
        (201, 0, [0.0, 0.0, 1.0]),
    ]
    return [*rows, *rows[:15], (10, 3, [0.0, 0.0, 0.0]), *cancelling_rows]


def test_window_metrics_handle_date_skew_ties_and_zero_vectors(
    spark, many_slices, articles, monkeypatch
):
    monkeypatch.setattr(topic_windows, "NUMBERS_PER_TASK", 10)
    days = {day for day, _, _ in articles}
    expected = [
        (day, window_days, *by_hand.compute_window_metrics(articles, day, window_days))
        for day in days
        for window_days in (7, 30)
    ]
    assert_same_rows(
        apply_window_metrics(spark, topic_windows.window_measures, articles), expected
    )


def test_daily_window_metrics_count_each_day_once_and_backfill_leading_nulls(
    spark, articles
):
    articles_by_day = {
        day: [row for row in articles if row[0] == day]
        for day in sorted({row[0] for row in articles})
    }
    daily_rows = [
        (
            day,
            Counter(sorted(row[1] for row in rows)).most_common(1)[0][0],
            np.mean([row[2] for row in rows], axis=0),
        )
        for day, rows in articles_by_day.items()
    ]
    expected = []
    for window_days in (7, 30):
        backfilled = [None] * 7
        for day, cluster, _ in reversed(daily_rows):
            day_metrics = by_hand.compute_window_metrics(daily_rows, day, window_days)
            backfilled = [
                next_value if value is None else value
                for value, next_value in zip(day_metrics, backfilled, strict=True)
            ]
            expected += (
                []
                if None in backfilled
                else [
                    (day, window_days, len(articles_by_day[day]), cluster, *backfilled)
                ]
            )
    assert expected
    assert_same_rows(
        apply_window_metrics(spark, topic_windows.window_measures_by_day, articles),
        expected,
    )
