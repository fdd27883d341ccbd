import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, pmod, when, xxhash64

from tests import by_hand
from tests.llm.corpus import SYLLABLES, make_documents, generate_text
from tests.support import assert_same_rows, to_pandas, sample_dir, table, to_tuples
from tocsin.llm import classifiers

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n"),
    (904, generate_text(1, 150_000)),
    *[(905, generate_text(2, 50))] * 2,
    (None, generate_text(2, 50)),
]


def hash_buckets(doc_ids, n_buckets):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_buckets for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def corpus():
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def labels(spark, corpus):
    return spark.read.parquet(f"{corpus}/labels.parquet")


# Quality


def test_document_statistics_for_short_text(spark):
    ((_, n_words, actual),) = to_tuples(
        classifiers.compute_document_statistics(
            make_documents(spark, [(1, "Go on go on go 7!\nEnd.")])
        )
    )
    ratios = np.array([2 / 22, 1 / 22, 1 / 22, 1 / 22, 1 / 22, 3 / 7, 2 / 7, 1 / 7])
    assert n_words == 7 and actual == pytest.approx(
        [*np.log1p([7, 22 / 7]), *np.arcsin(np.sqrt(ratios))]
    )


@pytest.mark.parametrize("shrinkage", [0, 0.3])
def test_quality_scores_match_gaussian_posterior_with_shrinkage(spark, shrinkage):
    rng = np.random.default_rng(1)
    n_features = len(classifiers.STATISTICS)
    classes = [rng.normal(0.3, 2, (40, n_features)), rng.normal(0, 1, (80, n_features))]
    points = np.concatenate(classes)
    true_labels = [0] * 40 + [1] * 80
    statistics = table(
        spark,
        [(n, 9, row) for n, row in enumerate(points.tolist())],
        "doc_id bigint, n_words bigint, statistics array<double>",
    )
    edge_case_labels = [(0, 1, 0), (1, None, 0), (None, 1, 0), (41, 1, 0), (999, 0, 0)]
    labels_df = table(
        spark,
        [*[(n, label, 0) for n, label in enumerate(true_labels)], *edge_case_labels],
        LABEL_SCHEMA,
    )
    model = classifiers.fit_quality_model(
        statistics, labels_df, pooling=0.25, shrinkage=shrinkage
    )

    covariances = [np.cov(rows.T, ddof=0) for rows in classes]
    pooled = (covariances[0] + 2 * covariances[1]) / 3
    densities = []
    between_var = (
        41 / 122 * 81 / 122 * (classes[0].mean(axis=0) - classes[1].mean(axis=0)) ** 2
    )
    for rows, class_cov in zip(classes, covariances, strict=True):
        covariance = (1 - shrinkage) * (
            0.75 * class_cov + 0.25 * pooled
        ) + shrinkage * np.diag(pooled.diagonal() + between_var)
        deviations = points - rows.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert_same_rows(
        classifiers.score_quality(statistics, model),
        list(enumerate((densities[1] / sum(densities)).tolist())),
    )


@pytest.mark.parametrize(
    ("marks", "share"),
    [([], 1 / 2), ([(904, 1, 0), (901, 0, 0)], 2 / 3)],
    ids=["no labels", "one class"],
)
def test_missing_class_falls_back_to_prior_and_blank_texts_score_zero(
    spark, marks, share
):
    statistics = classifiers.compute_document_statistics(
        make_documents(spark, EDGE_CASE_ROWS)
    )
    model = classifiers.fit_quality_model(statistics, table(spark, marks, LABEL_SCHEMA))
    expected = [
        (doc_id, share if (text or "").strip() else 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(classifiers.score_quality(statistics, model), expected)


def test_quality_model_fits_with_one_example_per_class(spark):
    statistics = classifiers.compute_document_statistics(
        make_documents(spark, [(1, generate_text(1, 50)), (2, "BUY!! " * 50)])
    )
    model = classifiers.fit_quality_model(
        statistics, table(spark, [(1, 1, 0), (2, 0, 0)], LABEL_SCHEMA)
    )
    assert_same_rows(classifiers.score_quality(statistics, model), [(1, 1.0), (2, 0.0)])


def test_quality_is_predicted_on_held_out_documents(spark, corpus, labels):
    pdf = to_pandas(
        classifiers.document_quality(spark, corpus).join(labels, "doc_id", "left")
    )
    assert (pdf["held_out"] == (hash_buckets(pdf["doc_id"], 5) == 0)).all()
    assert (
        pdf["score"].between(0, 1).all()
        and (pdf["predicted"] == (pdf["score"] >= 0.3)).all()
    )
    held_out = pdf[pdf["held_out"]].dropna()
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.97


# Toxicity. All abusive texts here are synthetic test data.


def test_later_category_uses_earlier_probability_as_feature(spark):
    insults = ["numbskull", "dimwit"]
    rows = [
        (n, f"{generate_text(n, 30)} {insults[n % 2] if n < 60 else ''}")
        for n in range(200)
    ]
    label_rows = [(n, int(n < 60), int(n < 60)) for n in range(200)] + [
        (0, 0, 0),
        (None, 1, 1),
        (100, None, 1),
    ]
    categories = ["insult", "toxic"]
    examples = classifiers.sample_toxicity_examples(
        make_documents(spark, rows + rows[:5]),
        table(spark, label_rows, "doc_id bigint, insult int, toxic int"),
        categories,
    )
    vocabulary, chain = classifiers.fit_toxicity_chain(examples, categories)
    assert (
        examples.count() == 200
        and vocabulary == sorted(insults)
        and chain[1].earlier_weights[0] > 1
    )

    test_rows = [
        *EDGE_CASE_ROWS,
        (1, "What a DIMWIT!"),
        (2, f"{generate_text(3, 150_000)} numbskull"),
    ]
    scores = to_tuples(
        classifiers.score_toxicity(make_documents(spark, test_rows), vocabulary, chain)
    )
    expected = [(doc_id, doc_id in (1, 2), doc_id in (1, 2)) for doc_id, _ in test_rows]
    assert_same_rows(
        [(doc_id, insult > 0.5, toxic > 0.5) for doc_id, insult, toxic in scores],
        expected,
    )


def test_chain_gives_low_weight_to_overfitted_earlier_classifier(spark):
    words = [generate_text(n, 4).replace(" ", "") for n in range(90)]
    examples = table(
        spark,
        [([word], n % 2, n % 2) for n, word in enumerate(words)],
        "words array<string>, a int, b int",
    )
    _, (first, second) = classifiers.fit_toxicity_chain(
        examples, ["a", "b"], known_words=words
    )
    assert min(map(abs, first.word_weights)) > 1 and second.earlier_weights[0] < 0.5


def test_toxicity_is_predicted_on_held_out_documents(spark, corpus, labels, tmp_path):
    is_held_out = col("doc_id") % 4 == 0
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    labels.where(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")
    true_labels = labels.where(is_held_out).withColumnRenamed("toxic", "truth")
    pdf = to_pandas(
        classifiers.document_toxicity(spark, str(tmp_path)).join(true_labels, "doc_id")
    )
    assert by_hand.f1(pdf["truth"], pdf["toxic"]) > 0.9
    category_flags = pdf.filter(like="p_kind") > 0.5
    assert category_flags.any().all() and len(category_flags.T.drop_duplicates()) == 3


def test_groups_words_that_cooccur_in_toxic_examples(spark):
    # Placeholders for abusive words.
    toxic = (
        [["oaf", "dolt"]] * 30
        + [["oaf", "clod"]] * 20
        + [["smite", "thrash"]] * 25
        + [["smite"]] * 5
    )
    rows = [([*words, "the"], 1) for words in toxic] + [(["the"], 0)] * 400
    examples = table(spark, rows, "words array<string>, toxic int")
    assert classifiers.group_cooccurring_words(examples, "toxic", 3) == [
        ["oaf", "clod", "dolt"],
        ["smite", "thrash"],
    ]
    assert (
        classifiers.group_cooccurring_words(examples.where("toxic = 0"), "toxic", 3)
        == []
    )


def test_chain_matches_dense_newton_fits_on_out_of_fold_probabilities(spark):
    def fit_logistic(x, y):
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = x.T * (p - p * p) @ x + 0.1 * np.eye(len(weights))
            weights -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * weights)
        return weights

    rng = np.random.default_rng(6)
    words = list("uvwxyz")
    has_word = rng.random((300, 6)) < 0.3
    y_a = rng.logistic(size=300) < 3 * has_word[:, 0] + 2 * has_word[:, 1] - 2
    y_b = rng.logistic(size=300) < 3 * y_a + 2 * has_word[:, 2] - 2
    rows = [
        (np.array(words)[mask].tolist(), int(a), int(b))
        for mask, a, b in zip(has_word, y_a, y_b, strict=True)
    ]
    examples = table(spark, rows, "words array<string>, a int, b int")
    folds = to_pandas(examples.select(pmod(xxhash64("words"), lit(3)).alias("fold")))[
        "fold"
    ].to_numpy()

    x = np.column_stack([has_word, np.ones(300)])
    out_of_fold_probs = np.zeros(300)
    for in_fold in (folds == fold for fold in range(3)):
        out_of_fold_probs[in_fold] = 1 / (
            1 + np.exp(-x[in_fold] @ fit_logistic(x[~in_fold], y_a[~in_fold]))
        )
    expected = [
        fit_logistic(x, y_a),
        fit_logistic(np.column_stack([x, out_of_fold_probs]), y_b),
    ]
    for model, weights in zip(
        classifiers.fit_toxicity_chain(examples, ["a", "b"], words)[1],
        expected,
        strict=True,
    ):
        assert [
            *model.word_weights,
            model.intercept,
            *model.earlier_weights,
        ] == pytest.approx(weights, abs=0.01)


# Language


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (20, 15)])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    codewords = classifiers.build_language_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (codewords.min(axis=0) == -1).all() and (codewords.max(axis=0) == 1).all()


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, generate_text(n, 40, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    edge_cases = [(1, None, "dd"), (2, "123", "dd"), (3, "unlabelled", None)]
    return classifiers.fit_language_model(
        make_documents(spark, rows + edge_cases), examples_per_language=30
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = classifiers.build_language_codewords(4)
    uniform_model = classifiers.LanguageModel(
        list("abcd"), codewords, None, np.full(codewords.shape, 1 / 7), None
    )
    for bit in range(7):
        assert list(
            uniform_model.decode(codewords * np.where(np.arange(7) == bit, -1, 1))[0]
        ) == [0, 1, 2, 3]
    flipped = np.flatnonzero(codewords[0] != codewords[3])[:2]
    equidistant = codewords[3] * np.where(np.isin(range(7), flipped), -1, 1)
    weights = uniform_model.loss_weights.copy()
    weights[3] = np.where(np.isin(range(7), flipped), 0, 1 / 5)
    assert uniform_model.decode(equidistant[None])[1] == pytest.approx(0)
    assert (
        classifiers.LanguageModel(list("abcd"), codewords, None, weights, None).decode(
            equidistant[None]
        )[0]
        == 3
    )


def plain_gram_counts(text):
    data = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))}  ".encode()
    ngrams = [
        int.from_bytes(data[i : i + size])
        for i in range(len(data) - 3)
        for size in (2, 3, 4)
    ]
    return np.bincount(
        [ngram * 2654435761 % 2**32 >> 15 for ngram in ngrams], minlength=2**17
    )


def test_languages_and_scores_match_per_bit_reference_fit(spark):
    # Mislabel some examples so that the bits are not equally reliable.
    examples = [
        (generate_text(n, 12, language), language)
        for language in SYLLABLES
        for n in range(12)
    ]
    examples += [(generate_text(50 + n, 12, "bb"), "aa") for n in range(3)]
    languages = list(SYLLABLES)
    codewords = np.array([[1, -1, 1], [-1, 1, 1], [-1, -1, -1]])
    texts = [
        [text for text, label in examples if label == language]
        for language in languages
    ]
    counts = np.array([sum(map(plain_gram_counts, lang_texts)) for lang_texts in texts])
    freqs = counts / counts.sum(axis=1, keepdims=True) + 0.1 / 2**17
    log_odds = [
        np.log(freqs[bit > 0].mean(axis=0) / freqs[bit < 0].mean(axis=0))
        for bit in codewords.T
    ]
    log_odds = np.array(
        [
            bit_log_odds / np.abs(freqs @ bit_log_odds).mean()
            for bit_log_odds in log_odds
        ]
    )

    def predict_bits(text):
        ngram_counts = plain_gram_counts(text)
        return np.tanh(log_odds @ ngram_counts / (ngram_counts.sum() + 20))

    outputs = [
        np.array([predict_bits(text) for text in lang_texts]) for lang_texts in texts
    ]
    accuracies = [
        (np.sign(bits) == codeword).mean(axis=0)
        for bits, codeword in zip(outputs, codewords, strict=True)
    ]

    def decode(output):
        losses = [
            np.average((1 - output * codewords[n]) / 2, weights=accuracies[n])
            for n in range(3)
        ]
        return np.argmin(losses), sorted(losses)[1] - min(losses)

    typical_margins = [decode(bits.mean(axis=0))[1] for bits in outputs]
    mixed_texts = [
        f"{generate_text(n, n % 5)}, {generate_text(n, n % 4, 'bb').upper()} 7 {generate_text(n, n % 3, 'cc')}"
        for n in range(1, 40)
    ]
    model = classifiers.fit_language_model(
        make_documents(spark, [(n, *example) for n, example in enumerate(examples)])
    )
    predictions = classifiers.identify_languages(
        make_documents(spark, list(enumerate(mixed_texts))), model
    )
    rows = to_tuples(predictions.select("document.doc_id", "lang_pred", "score"))
    assert len(rows) == len(mixed_texts) and np.ptp(accuracies[0]) > 0.1
    for doc_id, language, score in rows:
        best, margin = decode(predict_bits(mixed_texts[doc_id]))
        assert language == languages[best] and score == pytest.approx(
            min(margin / typical_margins[best], 1), abs=1e-4
        )


def test_decode_breaks_ties_by_first_codeword():
    codewords = classifiers.build_language_codewords(3)
    model = classifiers.LanguageModel(
        list("abc"), codewords, None, np.full(codewords.shape, 1 / 3), None
    )
    nearest, margins = model.decode(
        np.array([(codewords[1] + codewords[2]) / 2, np.zeros(3)])
    )
    assert list(nearest) == [1, 0] and not margins.any()


def test_identifies_languages_and_flags_mixed_or_letterless_texts_as_ambiguous(
    spark, language_model
):
    assert language_model.languages == list(SYLLABLES)
    monolingual = [
        (n, generate_text(500 + n, 8, language).upper())
        for n, language in enumerate(SYLLABLES)
    ]
    dominant_lang_last = (
        3,
        f"{generate_text(1, 12_000)} {generate_text(2, 40_000, 'bb')}",
    )
    mixed = (4, f"{generate_text(1, 300)} {generate_text(1, 300, 'bb')}")
    predictions = classifiers.identify_languages(
        make_documents(
            spark,
            [*monolingual, dominant_lang_last, mixed, (5, "12 + 3 €"), *EDGE_CASE_ROWS],
        ),
        language_model,
    )
    rows = to_tuples(
        predictions.select("document.doc_id", "lang_pred", "ambiguous", "score")
    )
    expected = [
        (0, "aa"),
        (1, "bb"),
        (2, "cc"),
        (3, "bb"),
        (904, "aa"),
        (905, "aa"),
        (905, "aa"),
        (None, "aa"),
    ]
    assert_same_rows([row[:2] for row in rows if not row[2]], expected)
    assert_same_rows(
        [row for row in rows if row[2] and row[0] != 4],
        [(n, "und", True, 0.0) for n in (5, 901, 902, 903)],
    )


@pytest.mark.parametrize("language", [None, "aa"])
def test_no_text_is_ambiguous_with_fewer_than_two_languages(spark, language):
    docs = make_documents(spark, [(1, generate_text(1, 20), language), (2, "x", None)])
    predictions = classifiers.identify_languages(
        docs, classifiers.fit_language_model(docs)
    )
    assert_same_rows(
        predictions.select("lang_pred", "ambiguous"), [(language or "und", False)] * 2
    )


def test_language_is_predicted_on_held_out_documents(spark, corpus):
    true_labels = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", "lang"
    )
    pdf = to_pandas(
        classifiers.document_language(spark, corpus).join(true_labels, "doc_id")
    )
    assert (pdf["held_out"] == (hash_buckets(pdf["doc_id"], 4) == 2)).all() and pdf[
        "score"
    ].between(0, 1).all()
    assert (pdf["lang_pred"] == pdf["lang"])[pdf["held_out"]].mean() > 0.99 and pdf[
        "ambiguous"
    ].mean() < 0.005


@pytest.mark.parametrize(
    "job", [classifiers.document_quality, classifiers.document_language]
)
def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path, job):
    id_hash = crc32(col("doc_id").cast("string"))
    lang = when(id_hash % 4 == 2, "wrong").otherwise(col("lang"))
    quality = when(id_hash % 5 == 0, 1 - col("quality")).otherwise(col("quality"))
    overrides = {
        "documents": {"lang": lang, "source": lit("other")},
        "labels": {"quality": quality},
    }
    for name, columns in overrides.items():
        spark.read.parquet(f"{sample}/{name}.parquet").withColumns(
            columns
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, sample))


@pytest.mark.parametrize(
    "job",
    [
        classifiers.document_quality,
        classifiers.document_toxicity,
        classifiers.document_language,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert job(spark, str(tmp_path)).collect() == []
