"""Tests for model fitting, cross-validation and grid search, using a synthetic signal and small parameter grids."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, unix_seconds, when

from tests import by_hand
from tests.support import assert_same_rows, to_pandas, to_records
from tocsin.plans import training
from tocsin.plans.panel import feature_array
from tocsin.plans.splits import TimeSeriesFoldConfig, split_holdout, build_training_sets
from tocsin.sources import store

FEATURE_COLUMNS = ["alarm_status_lags", "signal", "noise", "constant"]
TWO_FOLDS = TimeSeriesFoldConfig(2, gap=24)


@pytest.fixture(scope="module")
def sides(planted):
    return [
        split_holdout(planted).where(col("role") == role) for role in ("train", "test")
    ]


@pytest.fixture(scope="module")
def vectors(planted):
    return training.assemble_weighted_vectors(
        split_holdout(planted), "balanced_weight", FEATURE_COLUMNS
    ).checkpoint()


@pytest.fixture(scope="module")
def train(vectors):
    return vectors.where(col("role") == "train")


def held_out(model, vectors):
    counts = to_pandas(training.count_predictions([model], vectors)).query(
        "role == 'test'"
    )
    return counts.loc[counts.index.repeat(counts["count"])]


def test_logistic_regression_minimises_weighted_l2_log_loss(train, sides):
    c, train_pdf = 0.01, to_pandas(sides[0])
    model = training.fit_linear(train, LogisticRegression(), c).stages[-1]
    x = by_hand.build_feature_matrix(train_pdf, FEATURE_COLUMNS)[:, :3]
    y = train_pdf["alarm"].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    coefficients = model.coefficients.toArray()
    residuals = (
        c
        * len(y)
        / (2 * np.bincount(y)[y])
        * (y - 1 / (1 + np.exp(-x @ coefficients[:3] - model.intercept)))
    )
    assert [*(x.T @ residuals), residuals.sum()] == pytest.approx(
        coefficients, abs=5e-3
    )


def test_linear_svc_predicts_by_margin_sign(train, vectors):
    scored = held_out(training.fit_linear(train, LinearSVC(tol=1e-4), 0.1), vectors)
    assert (
        scored["score"].min() < -1
        and ((scored["score"] > 0) == scored["prediction"]).all()
    )
    assert by_hand.roc_auc(scored["alarm"], scored["score"]) > 0.85


def test_scoring_works_in_session_with_observed_metrics(spark, train, vectors):
    spark.range(1).observe(Observation(), count("*")).collect()
    scored = held_out(training.fit_decision_tree(train, 3, "gini", 10, "all"), vectors)
    assert by_hand.roc_auc(scored["alarm"], scored["score"]) > 0.8


def test_batched_cross_validation_matches_per_fold_fits(panel):
    settings = training.STUDY_BOOSTING._replace(trees=5, row_share=1.0)

    def fit_and_count(train, vectors):
        cols = {
            "training_set": lit(0),
            "features": vector_to_array("features"),
            "row_key": lit(0).cast("long"),
        }
        return training.count_predictions(
            [training.fit_boosted(train.withColumns(cols), settings)], vectors
        )

    expected = training.cross_validate(panel, TWO_FOLDS, "weight", fit_and_count)
    assert_same_rows(
        training.cross_validate_boosting(panel, TWO_FOLDS, "weight", [settings]).select(
            expected.columns
        ),
        expected,
    )


def test_random_forest_is_independent_of_core_count(planted, monkeypatch):
    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = split_holdout(planted).repartition(cores)
        vectors_df = training.assemble_weighted_vectors(
            df, "weight", FEATURE_COLUMNS, rows_per_partition=500
        ).checkpoint()
        model = RandomForestClassifier(subsamplingRate=0.8, seed=1, numTrees=3).fit(
            vectors_df
        )
        training.drop_training_summary(model)
        return training.count_predictions([model], vectors_df)

    assert_same_rows(fit_and_predict(2), fit_and_predict(4))


@pytest.mark.parametrize("alarm", [0, 1])
def test_models_trained_on_single_class_predict_that_class(sides, vectors, alarm):
    df = sides[0].where(col("alarm") == alarm)
    single_class_vectors = training.assemble_weighted_vectors(
        df, "weight", FEATURE_COLUMNS
    ).checkpoint()
    models = [
        training.fit_linear(single_class_vectors, LogisticRegression(), 1.0),
        training.fit_linear(single_class_vectors, LinearSVC(tol=1e-4), 1.0),
        training.fit_decision_tree(single_class_vectors, 3, "gini", 10, "all"),
        training.fit_boosted(
            build_training_sets(df, "weight", FEATURE_COLUMNS), training.STUDY_BOOSTING
        ),
    ]
    assert_same_rows(
        training.count_predictions(models, vectors).select("prediction").distinct(),
        [(alarm,)],
    )


def test_nodes_below_min_split_rows_are_not_split(train, vectors):
    tree = training.fit_decision_tree(train, 6, "gini", 5, "all")
    n_rows = train.count()
    counts = training.count_leaf_rows([tree], vectors)
    limits = [
        {"candidate": size, "tree": 0, "max_depth": 6, "min_split_rows": size}
        for size in (n_rows + 1, n_rows, 2)
    ]
    pruned = to_pandas(
        counts.join(
            training.score_pruned_leaves(train.sparkSession, [tree], limits),
            ["tree", "leaf"],
        )
    )
    assert list(
        pruned.groupby("candidate")["score"].nunique()[[n_rows + 1, n_rows]]
    ) == [1, 2]
    unpruned = pruned.query("candidate == 2 and role == 'test'")
    assert sorted(unpruned["score"].repeat(unpruned["count"])) == pytest.approx(
        sorted(held_out(tree, vectors)["score"])
    )


def test_cross_validation_does_not_leak_test_rows(planted):
    def get_last_fold_metrics(df):
        def fit_and_count(train, vectors):
            return training.count_predictions(
                [training.fit_linear(train, LogisticRegression(), 1.0)], vectors
            )

        metrics = training.cross_validate(
            df,
            TimeSeriesFoldConfig(2, gap=10),
            "balanced_weight",
            fit_and_count,
            FEATURE_COLUMNS,
        )
        return metrics.where(col("fold") == 1).first()

    last_third = unix_seconds("utc_hour") >= 480_400 * 3600
    baseline = get_last_fold_metrics(planted)
    flipped = get_last_fold_metrics(
        planted.withColumn(
            "alarm", when(last_third, 1 - col("alarm")).otherwise(col("alarm"))
        )
    )
    assert (baseline.train_rows, baseline.test_rows) == (3 * 390, 3 * 200)
    assert (flipped.train_f1, flipped.tp, flipped.tn) == (
        baseline.train_f1,
        baseline.fp,
        baseline.fn,
    )
    assert (
        flipped.roc_auc == pytest.approx(1 - baseline.roc_auc)
        and baseline.roc_auc > 0.85
    )


def test_permutation_importance_matches_reference(train, sides):
    pipeline = training.fit_linear(train, LogisticRegression(), 1.0)
    test_pdf = to_pandas(sides[1])
    test_df = sides[1].withColumn("values", feature_array(sides[1], FEATURE_COLUMNS))
    importances = {
        row["feature"]: row
        for row in to_records(
            training.compute_permutation_importance(
                test_df, pipeline, FEATURE_COLUMNS, repeats=20
            )
        )
    }
    scaler, model = pipeline.stages
    slopes = model.coefficients.toArray()[:3] / scaler.std.toArray()[:3]
    contributions = (
        by_hand.build_feature_matrix(test_pdf, FEATURE_COLUMNS)[:, :3]
        - scaler.mean.toArray()[:3]
    ) * slopes
    margin = contributions.sum(axis=1) + model.intercept
    rng = np.random.default_rng(12)
    baseline = by_hand.f1(test_pdf["alarm"], margin > 0)
    for name, contribution in zip(FEATURE_COLUMNS, contributions.T, strict=False):
        permuted_f1 = [
            by_hand.f1(
                test_pdf["alarm"],
                margin - contribution + rng.permutation(contribution) > 0,
            )
            for _ in range(200)
        ]
        assert importances[name]["importance_mean"] == pytest.approx(
            baseline - np.mean(permuted_f1), abs=0.02
        )
        assert (importances[name]["baseline_f1"], importances[name]["test_rows"]) == (
            pytest.approx(baseline),
            len(test_pdf),
        )
    assert [
        importances["constant"][f"importance_{stat}"] for stat in ("mean", "std", "pct")
    ] == [0, 0, 0]
    assert importances["signal"]["importance_std"] > 0
    assert sum(
        abs(row["importance_pct"]) for row in importances.values()
    ) == pytest.approx(100, abs=0.03)


def test_pruned_trees_match_trees_trained_to_same_depth(
    spark, sample, panel, store_dir
):
    grid = training.TREE_GRID | {
        "max_depth": [2, 5],
        "min_split_rows": [2],
        "min_leaf_rows": [20],
    }
    grid["split_features"] = ["all"]

    def fit_and_count(train, vectors):
        candidates = training.expand_param_grid(grid)
        trees = [
            training.fit_decision_tree(
                train, params["max_depth"], params["criterion"], 20, "all"
            )
            for params in candidates
        ]
        return training.count_predictions(trees, vectors)

    compare_cols = [
        *grid,
        "folds",
        "test_rows",
        "mean_train_f1",
        "mean_test_f1",
        "place",
    ]
    expected = training.rank_candidates(
        training.cross_validate(panel, TWO_FOLDS, "weight", fit_and_count), grid
    )
    actual = training.decision_tree_grid_search(
        spark, sample, store_dir, grid, TWO_FOLDS
    )
    assert_same_rows(actual.select(*compare_cols), expected.select(*compare_cols))

    model_dir = store.get_current_folder(spark, f"{store_dir}/tuned_tree")
    n_nodes = RandomForestClassificationModel.load(f"{model_dir}/tree").totalNumNodes
    assert spark.read.parquet(f"{model_dir}/leaf_scores").count() == (n_nodes + 1) // 2


def test_loaded_tree_respects_min_split_rows(panel, store_dir):
    grid = {name: values[:1] for name, values in training.TREE_GRID.items()} | {
        "min_split_rows": [panel.count()]
    }
    training.tune_tree(panel, store_dir, grid, TWO_FOLDS)
    vectors = training.assemble_weighted_vectors(
        panel.withColumn("role", lit("train")), "weight"
    )
    stump = training.fit_decision_tree(vectors, 1, "gini", 20, "all")
    expected = training.count_predictions(
        [stump], vectors.withColumn("role", lit("test"))
    )
    scored = training.score_tuned_model(panel, store_dir, "decision_tree")
    assert_same_rows(
        scored.groupBy("alarm", "prediction", "score").count(),
        expected.drop("candidate", "role"),
    )


def test_panel_too_short_for_any_fold_returns_empty_results(panel):
    first_day = panel.orderBy("utc_hour").limit(200)
    assert training.rank_linear_candidates(
        first_day, training.LOGISTIC, {"c": [1.0]}, folds=2
    ).isEmpty()
    assert training.cross_validate_boosting(
        first_day, TimeSeriesFoldConfig(2, gap=168), "weight", [training.STUDY_BOOSTING]
    ).isEmpty()
