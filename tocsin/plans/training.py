"""Model experiments on the core panel: cross-validation, hyperparameter search and feature importance.

MLlib's ``CrossValidator`` trains on everything outside the test fold, which leaks future data, so time-series
cross-validation is implemented here. Boosted trees and linear classifiers share passes over the data across all folds
and candidates, while MLlib models run their folds concurrently. Both paths produce a table of prediction counts from
which a single job computes the metrics.
"""

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tocsin.functions import clock
from tocsin.models.boosting import (
    BoostedModel,
    fit_together,
    gini_tree,
    score_together,
    with_leaf_shares,
)
from tocsin.models.linear import (
    LOGISTIC,
    SQUARED_HINGE,
    LinearModel,
    Loss,
    fit_linear_models,
    fit_squared_hinge,
    margins_together,
)
from tocsin.models.trees import Boosting
from tocsin.operators.statistics import (
    OUTCOMES,
    confusion_counts,
    evaluate_predictions,
    with_row_number,
    with_count_metrics,
)
from tocsin.plans.panel import (
    CORE_COLUMNS,
    CORE_FEATURE_NAMES,
    PANEL_KEY,
    SEED,
    filter_hour_range,
    core_panel_by_week,
    feature_array,
)
from tocsin.plans.splits import (
    HOLDOUT_HOURS,
    SHARED_FOLDS,
    TimeSeriesFoldConfig,
    compute_fold_boundaries,
    build_fold_roles,
    split_holdout,
    compute_sample_weights,
    split_stratified,
    build_training_sets,
)
from tocsin.sources import store

log = logging.getLogger(__name__)

STUDY_NUM_TREES = 100
STUDY_BOOSTING = Boosting(
    STUDY_NUM_TREES,
    learning_rate=0.08,
    max_depth=5,
    row_share=0.8,
    column_share=0.8,
    seed=SEED,
)
STUDY_TREE_PARAMS = {
    "maxDepth": 10,
    "minInstancesPerNode": 50,
    "weightCol": "weight",
    "seed": SEED,
}

BOOSTING_GRID = {
    "max_trees": [100, 300],
    "max_depth": [4, 6, 8],
    "learning_rate": [0.05, 0.1],
}
TREE_GRID = {
    "criterion": ["gini", "entropy"],
    "max_depth": [5, 10, 20],
    "min_split_rows": [20, 100],
    "min_leaf_rows": [20, 50, 100],
    "split_features": ["all", "sqrt"],
}
LOGISTIC_GRID = {"c": [0.01, 1.0, 10.0]}
SUPPORT_VECTOR_GRID = {"c": [0.01, 0.1, 1.0]}
TUNED_BOOSTING = {"max_trees": 300, "max_depth": 8, "learning_rate": 0.1}
# Output path of each tuned model, relative to the store directory.
TUNED_MODEL_TABLES = {
    "boosted_trees": "tuned_boosting",
    "decision_tree": "tuned_tree",
    "linear_svc": "tuned_svc",
}
# Start of the recent training window, in local time.
TRAINING_START = datetime(2025, 1, 1)
# Categorical codes and flags, which are not standardised for least squares.
UNSCALED_FEATURES = ["preciptype_code", "conditions_code", "is_weekend", "day_of_week"]

PREDICTION_SCHEMA = "fold int, candidate int, role string, alarm int, prediction int, score double, count bigint"
TEST_COUNTS = ["test_rows", "test_positives", *OUTCOMES]
METRICS = [
    "train_f1",
    "test_f1",
    "precision_score",
    "recall_score",
    "mcc",
    "roc_auc",
    "average_precision",
]
RANKING_COLUMNS = [
    "folds",
    "test_rows",
    "mean_train_f1",
    "mean_test_f1",
    "mean_average_precision",
    "place",
]
# MLlib caches the training data of every running fit, so limit concurrency for large folds.
CONCURRENT_FOLDS, CONCURRENT_ROWS = 10, 20_000_000
# Trees sample per partition, so this affects the fitted model just as the seed does.
ROWS_PER_PARTITION = 50_000


# Fitting


def assemble_vectors(df: DataFrame, columns: Sequence[str] = CORE_COLUMNS) -> DataFrame:
    """Add MLlib's ``features`` and ``label`` columns, for operations that do not depend on partitioning."""
    label = (
        col("alarm")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    return df.select(
        "*", array_to_vector(feature_array(df, columns)).alias("features"), label
    )


def assemble_weighted_vectors(
    df: DataFrame,
    weighting: str,
    columns: Sequence[str] = CORE_COLUMNS,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Build MLlib input from rows with a ``role``, using the named ``compute_sample_weights`` of the training split.

    Rows are partitioned by key only, so a fit is reproducible on any cluster and a lost partition draws the same
    random subsamples when it is recomputed.
    """
    train = df.where(col("role") == "train")
    weight = compute_sample_weights(train)[weighting]
    num_partitions = max(1, math.ceil(train.count() / rows_per_partition))
    partitioned = df.repartition(num_partitions, *PANEL_KEY).sortWithinPartitions(
        "role", *PANEL_KEY
    )
    # If all rows are alarms, or all are state changes, the formulas give every row a weight of zero.
    weight = when(weight > 0, weight).otherwise(1.0).alias("weight")
    return assemble_vectors(partitioned, columns).select(
        "role", "alarm", "features", "label", weight
    )


def drop_training_summary(model: Model) -> None:
    """Drop the training summary, which references the session and is serialised with the model for every scoring task.

    In Spark 4.1 that serialisation fails once anything in the session has used an ``Observation``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())


def fit_linear(
    train: DataFrame, classifier: LinearSVC | LogisticRegression, c: float
) -> PipelineModel:
    """Fit a linear classifier on standardised features, with inverse regularisation strength ``c``.

    ``c`` scales the summed loss, whereas MLlib's ``regParam`` scales the penalty and the loss is averaged. The
    conversion relies on balanced weights that sum to the row count.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    classifier.setParams(
        featuresCol="scaled",
        weightCol="weight",
        regParam=1 / (c * train.count()),
        standardization=False,
    )
    if isinstance(classifier, LogisticRegression):
        # With two-class label metadata, MLlib's logistic regression predicts an alarm if trained only on negatives.
        train = train.withMetadata("label", {})
    pipeline = Pipeline(stages=[scaler, classifier]).fit(train)
    drop_training_summary(pipeline.stages[-1])
    return pipeline


def fit_boosted(train: DataFrame, config: Boosting) -> BoostedModel:
    """Fit boosted trees on a single training set from ``build_training_sets``."""
    if not (fitted := fit_together(train, [config])):
        raise ValueError("There are no rows to train on.")
    return fitted[0][0]


def holdout_model(
    panel: DataFrame, trees: int = STUDY_NUM_TREES
) -> tuple[BoostedModel, DataFrame]:
    """Fit class-weighted boosted trees with the panel's last week held out; return the model and the holdout rows."""
    split_df = split_holdout(panel)
    train = build_training_sets(
        split_df.where(col("role") == "train"), "rounded_class_weight"
    )
    return fit_boosted(train, STUDY_BOOSTING._replace(trees=trees)), split_df.where(
        col("role") == "test"
    ).drop("role")


# Validation


def count_predictions(models: Sequence[Model], vectors: DataFrame) -> DataFrame:
    """Score the rows with all models in one pass and aggregate prediction counts per ``candidate`` (model index).

    The score is a probability if available, otherwise a margin. Training rows are not ranked, so their score is zeroed.
    """
    scored = vectors.select("role", "alarm", "features")
    for i, model in enumerate(models):
        output = model.transform(scored)
        score = vector_to_array(
            "probability" if "probability" in output.columns else "rawPrediction"
        )[1]
        result = struct(
            score.alias("score"), col("prediction").cast("int").alias("prediction")
        )
        scored = output.select(*scored.columns, result.alias(f"result_{i}"))
    results = array(*[f"result_{i}" for i in range(len(models))])
    test_score = when(col("role") == "test", col("result.score")).otherwise(0.0)
    return (
        scored.select("role", "alarm", posexplode(results).alias("candidate", "result"))
        .groupBy(
            "candidate", "role", "alarm", "result.prediction", test_score.alias("score")
        )
        .count()
    )


def compute_split_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all test metrics, plus the training row count and F1, from prediction counts."""
    metrics = evaluate_predictions(
        predictions, [*by, "role"], weight="count"
    ).checkpoint()
    train = (
        metrics.where(col("role") == "train")
        .select(*by, "cases", "f1")
        .toDF(*by, "train_rows", "train_f1")
    )
    return (
        metrics.where(col("role") == "test")
        .withColumnsRenamed(
            {"cases": "test_rows", "positives": "test_positives", "f1": "test_f1"}
        )
        .join(train, list(by))
    )


def cross_validate(
    panel: DataFrame,
    rule: TimeSeriesFoldConfig,
    weighting: str,
    fit_and_score: Callable[[DataFrame, DataFrame], DataFrame],
    columns: Sequence[str] = CORE_COLUMNS,
    extra_train: DataFrame | None = None,
    concurrent_folds: int = CONCURRENT_FOLDS,
    single_fit: bool = False,
) -> DataFrame:
    """Run time-series cross-validation and return ``compute_split_metrics`` per ``candidate`` and ``fold``.

    ``fit_and_score`` takes a fold's training vectors and all its vectors, and returns ``count_predictions`` output.
    ``extra_train`` is added to every fold's training data. Lower ``concurrent_folds`` if the cluster cannot cache all
    folds at once. With ``single_fit`` the vectors are read only once, so they are not checkpointed, and rows are
    scored without repartitioning.
    """
    spark = panel.sparkSession
    hour = col("utc_hour")
    boundaries = {
        name: clock.hour_no(col(name))
        for name in ("train_start", "train_end", "test_start", "test_end")
    }
    sorted_folds = sorted(
        compute_fold_boundaries(panel, rule).withColumns(boundaries).collect(),
        reverse=True,
    )

    def run_fold(fold: Row) -> DataFrame:
        is_train = hour <= clock.utc_datetime(fold.train_end)
        is_test = hour >= clock.utc_datetime(fold.test_start)
        fold_df = filter_hour_range(panel, fold.train_start, fold.test_end).where(
            is_train | is_test
        )
        fold_df = fold_df.withColumn("role", when(is_train, "train").otherwise("test"))
        if extra_train is not None:
            fold_df = fold_df.unionByName(extra_train.withColumn("role", lit("train")))
        partitioned = assemble_weighted_vectors(fold_df, weighting, columns)
        if single_fit:
            vectors = assemble_vectors(fold_df, columns)
        else:
            vectors = partitioned = partitioned.checkpoint()
        prediction_counts = fit_and_score(
            partitioned.where(col("role") == "train"), vectors
        ).checkpoint()
        return prediction_counts.withColumn("fold", lit(fold.fold))

    max_train_rows = max((fold.train_rows for fold in sorted_folds), default=1)
    with ThreadPoolExecutor(
        max(1, min(concurrent_folds, CONCURRENT_ROWS // max_train_rows))
    ) as pool:
        fold_results = list(
            pool.map(inheritable_thread_target(spark)(run_fold), sorted_folds)
        )
    predictions = (
        reduce(DataFrame.unionByName, fold_results)
        if fold_results
        else spark.createDataFrame([], PREDICTION_SCHEMA)
    )
    return compute_split_metrics(predictions, ["candidate", "fold"])


def evaluate_training_sets(
    scored: DataFrame, folds: Sequence[int], threshold: float = 0.5
) -> DataFrame:
    """Compute split metrics per ``training_set`` and ``candidate`` from each row's ``score``, and add the ``fold``."""
    score = col("score")
    predictions = (
        scored.withColumn("prediction", (score > threshold).cast("int"))
        .withColumn("score", when(col("role") == "test", score).otherwise(0.0))
        .groupBy("training_set", "candidate", "role", "alarm", "prediction", "score")
        .count()
        .checkpoint()
    )
    fold = get(lit(list(folds)).cast("array<int>"), "training_set")
    return compute_split_metrics(predictions, ["training_set", "candidate"]).withColumn(
        "fold", fold
    )


def cross_validate_boosting(
    panel: DataFrame,
    rule: TimeSeriesFoldConfig,
    weighting: str,
    candidates: Sequence[Boosting],
) -> DataFrame:
    """Cross-validate boosted trees in shared passes over the data; return metrics per ``candidate`` and ``fold``."""
    roles = build_fold_roles(panel, rule)
    training_sets = build_training_sets(panel, weighting, roles=list(roles.values()))
    models = fit_together(training_sets.where(col("role") == "train"), candidates)
    return evaluate_training_sets(score_together(training_sets, models), roles)


def cross_validate_linear(
    panel: DataFrame,
    roles: dict[int, Column],
    loss: Loss,
    c_values: Sequence[float],
    columns: Sequence[str] = CORE_COLUMNS,
) -> DataFrame:
    """Cross-validate class-balanced linear classifiers; return metrics per ``candidate`` (value of c) and ``fold``."""
    training_sets = build_training_sets(
        panel, "balanced_weight", columns, list(roles.values())
    )
    models = fit_linear_models(
        training_sets.where(col("role") == "train"), loss, c_values
    )
    return evaluate_training_sets(
        margins_together(training_sets, models), roles, threshold=0.0
    )


def cross_validate_classifier(
    panel: DataFrame, classifier: Estimator, weighting: str
) -> DataFrame:
    """Cross-validate an MLlib classifier and return its report from ``build_fold_report``."""

    def fit_and_score(train: DataFrame, vectors: DataFrame) -> DataFrame:
        model = classifier.copy().fit(train)
        drop_training_summary(model)
        return count_predictions([model], vectors)

    return build_fold_report(
        cross_validate(panel, SHARED_FOLDS, weighting, fit_and_score, single_fit=True)
    )


def build_fold_report(metrics: DataFrame) -> DataFrame:
    """Return one model's metrics per fold, with the mean and standard deviation of test F1 across folds."""
    pooled = metrics.agg(*[F.sum(name).alias(name) for name in OUTCOMES]).first()
    log.info("Confusion counts pooled over the folds: %s.", pooled.asDict())
    return metrics.select(
        "fold",
        *TEST_COUNTS,
        *METRICS,
        avg("test_f1").over(Window.partitionBy()).alias("mean_test_f1"),
        stddev_pop("test_f1").over(Window.partitionBy()).alias("std_test_f1"),
    )


def boosted_trees_validation(
    spark: SparkSession, data_dir: str, trees: int = STUDY_NUM_TREES
) -> DataFrame:
    """Cross-validate class-weighted boosted trees on time-series folds."""
    panel = core_panel_by_week(spark, data_dir)
    config = STUDY_BOOSTING._replace(trees=trees)
    return build_fold_report(
        cross_validate_boosting(panel, SHARED_FOLDS, "rounded_class_weight", [config])
    )


def decision_tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the untuned, class-balanced decision tree on time-series folds, as a grid search baseline."""
    return cross_validate_classifier(
        core_panel_by_week(spark, data_dir),
        DecisionTreeClassifier(**STUDY_TREE_PARAMS),
        "balanced_weight",
    )


def random_forest_validation(
    spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 6
) -> DataFrame:
    """Cross-validate a single class-balanced random forest for all regions on time-series folds."""
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, weightCol="weight", seed=SEED
    )
    return cross_validate_classifier(
        core_panel_by_week(spark, data_dir), forest, "balanced_weight"
    )


def linear_svc_random_split(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Evaluate a linear SVC on a stratified random 80/20 split, for comparison with time-series folds."""
    split_df = split_stratified(core_panel_by_week(spark, data_dir))
    metrics = cross_validate_linear(split_df, {1: col("role")}, SQUARED_HINGE, [c])
    return metrics.select("train_rows", *TEST_COUNTS, *METRICS)


def training_setup_comparison(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRAINING_START,
    trees: int = STUDY_NUM_TREES,
    rule: TimeSeriesFoldConfig = SHARED_FOLDS,
) -> DataFrame:
    """Compare two sample weightings and two training windows (from ``start``, full history) on the same folds.

    The folds are built from the hours since ``start``. A decision tree and boosted trees are fitted for each of the
    four setups, all in shared passes over the data.
    """
    panel = core_panel_by_week(spark, data_dir)
    is_recent = col("utc_hour") >= clock.utc_datetime(
        clock.datetime_to_epoch_hour(start)
    )
    folds = build_fold_roles(panel.where(is_recent), rule)
    history_labels = [f"from_{start.year}", "all"]
    weightings = {"balanced": "balanced_weight", "combined": "weight"}
    roles = [
        *folds.values(),
        *[when(is_recent, role).otherwise("train") for role in folds.values()],
    ]

    set_id = col("training_set")
    balanced, combined = [
        build_training_sets(panel, weighting, roles=roles)
        for weighting in weightings.values()
    ]
    training_sets = balanced.unionByName(
        combined.withColumn("training_set", set_id + len(roles))
    )
    tree_config = gini_tree(
        STUDY_TREE_PARAMS["maxDepth"], STUDY_TREE_PARAMS["minInstancesPerNode"]
    )
    fitted = fit_together(
        training_sets.where(col("role") == "train"),
        [tree_config, STUDY_BOOSTING._replace(trees=trees)],
    )
    models = {
        i: [with_leaf_shares(tree), boosted] for i, (tree, boosted) in fitted.items()
    }

    metrics = evaluate_training_sets(
        score_together(training_sets, models), 4 * list(folds)
    ).select(
        get(lit(["decision_tree", "boosted_trees"]), "candidate").alias("model"),
        get(lit(list(weightings)), (set_id >= len(roles)).cast("int")).alias(
            "weighting"
        ),
        get(lit(history_labels), (set_id % len(roles) >= len(folds)).cast("int")).alias(
            "history"
        ),
        "fold",
        "train_rows",
        *TEST_COUNTS,
        *METRICS,
    )
    summaries = metrics.groupBy("model", "weighting", "history").agg(
        *[F.sum(name).alias(name) for name in OUTCOMES],
        *[avg(name).alias(f"mean_{name}") for name in METRICS],
        *[stddev_pop(name).alias(f"std_{name}") for name in METRICS],
    )
    for summary in summaries.collect():
        log.info("Training setup over all folds: %s.", summary.asDict())
    return metrics


# Hyperparameter search


def expand_param_grid(grid: dict[str, list]) -> list[dict]:
    """Return every parameter combination in the grid; the list index is its ``candidate`` ID."""
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


def rank_candidates(metrics: DataFrame, grid: dict[str, list]) -> DataFrame:
    """Rank candidates by mean test F1 (``place``), with their parameters, pooled counts and unweighted fold means."""
    param_structs = array(
        *[
            struct(*[lit(params[name]).alias(name) for name in grid])
            for params in expand_param_grid(grid)
        ]
    )
    means = [
        F.round(avg(name), 12).alias(f"mean_{name}")
        for name in ("train_f1", "test_f1", "average_precision")
    ]
    return (
        metrics.groupBy("candidate")
        .agg(
            F.count("*").cast("int").alias("folds"),
            *[F.sum(name).alias(name) for name in TEST_COUNTS],
            *means,
        )
        .withColumn(
            "place",
            row_number().over(Window.orderBy(desc("mean_test_f1"), "candidate")),
        )
        .withColumn("settings", get(param_structs, "candidate"))
        .select("settings.*", "*")
        .checkpoint()
    )


def build_boosting_config(params: dict) -> Boosting:
    """Build the boosting config for one parameter combination from BOOSTING_GRID."""
    return Boosting(
        params["max_trees"],
        params["learning_rate"],
        params["max_depth"],
        row_share=0.8,
        seed=SEED,
    )


def boosted_trees_grid_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    grid: dict[str, list] = BOOSTING_GRID,
    rule: TimeSeriesFoldConfig = SHARED_FOLDS,
) -> DataFrame:
    """Grid-search boosted trees (12 combinations by default), then refit the best on all rows and save it."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    panel = core_panel_by_week(spark, data_dir, store_dir)
    candidates = [build_boosting_config(params) for params in expand_param_grid(grid)]
    ranking = rank_candidates(
        cross_validate_boosting(panel, rule, "weight", candidates), grid
    )
    if best := ranking.where(col("place") == 1).first():
        with store.new_version(spark, f"{store_dir}/tuned_boosting") as model_dir:
            fit_boosted(
                build_training_sets(panel, "weight"), candidates[best.candidate]
            ).save(model_dir)
    return ranking.select(*grid, *RANKING_COLUMNS)


def fit_decision_tree(
    train: DataFrame,
    max_depth: int,
    criterion: str,
    min_leaf_rows: int,
    split_features: str,
) -> Model:
    """Fit a decision tree on all rows as a single-tree forest, because only forests support feature subsampling."""
    tree = RandomForestClassifier(
        numTrees=1,
        bootstrap=False,
        impurity=criterion,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy=split_features,
        weightCol="weight",
        leafCol="leaves",
        seed=SEED,
    ).fit(train)
    drop_training_summary(tree)
    return tree


def count_leaf_rows(trees: Sequence[Model], vectors: DataFrame) -> DataFrame:
    """Count rows per ``tree``, ``leaf`` (indexed left to right), ``role`` and ``alarm``."""
    leaves_df = vectors.select("role", "alarm", "features")
    leaf_cols = [f"leaf_{i}" for i in range(len(trees))]
    for tree, name in zip(trees, leaf_cols, strict=True):
        leaves_df = tree.transform(leaves_df).select(
            *leaves_df.columns, vector_to_array("leaves")[0].cast("int").alias(name)
        )
    return (
        leaves_df.select(
            "role", "alarm", posexplode(array(*leaf_cols)).alias("tree", "leaf")
        )
        .groupBy("tree", "leaf", "role", "alarm")
        .count()
    )


def score_pruned_leaves(
    spark: SparkSession, trees: Sequence[Model], limits: Sequence[dict]
) -> DataFrame:
    """Score each leaf per ``candidate`` in ``limits``, which gives its ``tree``, ``max_depth`` and ``min_split_rows``.

    Limiting depth or split size is equivalent to pruning a tree grown without those limits. Pruning therefore
    yields all such trees from one fit, and provides the minimum split size that MLlib lacks.
    The ``score`` is the weighted alarm rate of the first node on the root-to-leaf path that cannot be split.
    """
    # A saved tree is a table of nodes in depth-first order, with their row counts and weighted class totals.
    scratch_dir = store.create_scratch_dir(spark)
    for i, tree in enumerate(trees):
        tree.save(f"{scratch_dir}/{i}")
    class_totals = col("nodeData.impurityStats")
    nodes = spark.read.parquet(f"{scratch_dir}/*/data").select(
        regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]+$", 1)
        .cast("int")
        .alias("tree"),
        col("nodeData.id").alias("node"),
        col("nodeData.leftChild").alias("left"),
        col("nodeData.rightChild").alias("right"),
        col("nodeData.rawCount").alias("rows"),
        (class_totals[1] / (class_totals[0] + class_totals[1])).alias("share"),
    )

    def compute_leaf_ranges(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        is_leaf = (pdf["left"] < 0).to_numpy()
        first_leaf = is_leaf.cumsum() - is_leaf
        last_leaf = is_leaf.cumsum() - 1
        depth = [0] * len(pdf)
        splits = pdf.loc[~is_leaf, ["node", "left", "right"]].to_numpy()
        for node, left, right in splits:
            depth[left] = depth[right] = depth[node] + 1
        for node, _, right in splits[::-1]:
            last_leaf[node] = last_leaf[right]
        return pdf[["tree", "rows", "share"]].assign(
            depth=depth, first_leaf=first_leaf, last_leaf=last_leaf
        )

    is_terminal = (
        (col("first_leaf") == col("last_leaf"))
        | (col("depth") >= col("max_depth"))
        | (col("rows") < col("min_split_rows"))
    )
    return (
        nodes.groupBy("tree")
        .applyInPandas(
            compute_leaf_ranges,
            "tree int, rows bigint, share double, depth int, first_leaf int, last_leaf int",
        )
        .join(broadcast(spark.createDataFrame(pa.Table.from_pylist(limits))), "tree")
        .where(is_terminal)
        .withColumn("leaf", explode(sequence("first_leaf", "last_leaf")))
        .groupBy(col("candidate").cast("int"), "tree", "leaf")
        .agg(min_by("share", "depth").alias("score"))
    )


def tune_tree(
    panel: DataFrame, store_dir: str, grid: dict[str, list], rule: TimeSeriesFoldConfig
) -> DataFrame:
    """Rank decision tree hyperparameters on time-series folds, then refit the best on all rows and save it.

    Combinations that differ only in depth or split size share one fit. The unpruned ``tree`` is saved along with the
    ``leaf_scores`` that apply the pruning; ``score_tuned_model`` loads and joins them.
    """
    spark = panel.sparkSession
    fit_configs = expand_param_grid(
        {name: grid[name] for name in ("criterion", "min_leaf_rows", "split_features")}
    )
    limits = [
        {
            "candidate": i,
            "tree": fit_configs.index({name: params[name] for name in fit_configs[0]}),
        }
        | params
        for i, params in enumerate(expand_param_grid(grid))
    ]

    def fit_and_score(train: DataFrame, vectors: DataFrame) -> DataFrame:
        trees = [
            fit_decision_tree(train, max(grid["max_depth"]), **config)
            for config in fit_configs
        ]
        leaf_counts = count_leaf_rows(trees, vectors)
        return leaf_counts.join(
            score_pruned_leaves(spark, trees, limits), ["tree", "leaf"]
        ).select(
            "candidate",
            "role",
            "alarm",
            (col("score") > 0.5).cast("int").alias("prediction"),
            "score",
            "count",
        )

    ranking = rank_candidates(
        cross_validate(panel, rule, "weight", fit_and_score), grid
    )
    if best := ranking.where(col("place") == 1).first():
        full_train = assemble_weighted_vectors(
            panel.withColumn("role", lit("train")), "weight"
        ).checkpoint()
        tree = fit_decision_tree(
            full_train,
            best.max_depth,
            best.criterion,
            best.min_leaf_rows,
            best.split_features,
        )
        leaf_scores = score_pruned_leaves(
            spark, [tree], [limits[best.candidate] | {"tree": 0}]
        )
        with store.new_version(spark, f"{store_dir}/tuned_tree") as model_dir:
            tree.save(f"{model_dir}/tree")
            leaf_scores.select("leaf", "score").write.parquet(
                f"{model_dir}/leaf_scores"
            )
    return ranking.select(*grid, *RANKING_COLUMNS)


def decision_tree_grid_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    grid: dict[str, list] = TREE_GRID,
    rule: TimeSeriesFoldConfig = SHARED_FOLDS,
) -> DataFrame:
    """Grid-search a decision tree (72 combinations by default), then refit the best on all rows and save it."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    return tune_tree(
        core_panel_by_week(spark, data_dir, store_dir), store_dir, grid, rule
    )


def rank_linear_candidates(
    panel: DataFrame, loss: Loss, grid: dict[str, list], folds: int
) -> DataFrame:
    """Rank the values of ``c`` for a class-balanced linear classifier, on time-series folds with a one-week gap."""
    roles = build_fold_roles(
        panel, TimeSeriesFoldConfig(folds, gap=clock.HOURS_PER_WEEK)
    )
    return rank_candidates(cross_validate_linear(panel, roles, loss, grid["c"]), grid)


def logistic_regression_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation of a logistic regression and report the confusion counts pooled over folds."""
    ranking = rank_linear_candidates(
        core_panel_by_week(spark, data_dir), LOGISTIC, LOGISTIC_GRID, folds=5
    )
    return ranking.select(
        "c", "folds", *TEST_COUNTS, "mean_test_f1", (col("place") == 1).alias("is_best")
    )


def tune_svc(panel: DataFrame, store_dir: str) -> DataFrame:
    """Rank regularisation strengths for a linear SVC, then refit the best on all rows and save it."""
    ranking = rank_linear_candidates(panel, SQUARED_HINGE, SUPPORT_VECTOR_GRID, folds=3)
    if best := ranking.where(col("place") == 1).first():
        fitted = fit_linear_models(
            build_training_sets(panel, "balanced_weight"), SQUARED_HINGE, [best.c]
        )
        with store.new_version(
            panel.sparkSession, f"{store_dir}/tuned_svc"
        ) as model_dir:
            fitted[0][0].save(panel.sparkSession, model_dir)
    return ranking.select("c", *RANKING_COLUMNS)


def linear_svc_search(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Tune the regularisation of the squared-hinge SVC, then refit it on all rows and save it."""
    store_dir = store_dir or store.create_scratch_dir(spark)
    return tune_svc(core_panel_by_week(spark, data_dir, store_dir), store_dir)


def squared_hinge_svc_fit(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit a class-balanced SVC with squared hinge loss on the whole panel and return its coefficients.

    Each feature's row holds its mean, standard deviation and standardised coefficient. The result is empty unless
    both classes are present.
    """
    rows = []
    if model := fit_squared_hinge(
        build_training_sets(core_panel_by_week(spark, data_dir), "balanced_weight"), c
    ):
        feature_stats = [
            *zip(
                CORE_FEATURE_NAMES,
                model.means.tolist(),
                model.deviations.tolist(),
                strict=True,
            )
        ]
        for stats, coefficient in zip(
            [*feature_stats, ("intercept", None, None)], model.coefficients, strict=True
        ):
            rows.append((*stats, float(coefficient), model.train_rows, model.objective))
    schema = "feature string, mean double, deviation double, coefficient double, train_rows bigint, objective double"
    return spark.createDataFrame(rows, schema)


# Scoring with tuned models


def score_tuned_model(df: DataFrame, store_dir: str, model_name: str) -> DataFrame:
    """Load a model from TUNED_MODEL_TABLES; return each row's ``score`` (probability or margin) and ``prediction``."""
    spark = df.sparkSession
    model_dir = store.get_current_folder(
        spark, f"{store_dir}/{TUNED_MODEL_TABLES[model_name]}"
    )
    vectors = df.select(
        *PANEL_KEY,
        "alarm",
        array_to_vector(feature_array(df, CORE_COLUMNS)).alias("features"),
    )
    if model_name == "boosted_trees":
        scored = BoostedModel.load(model_dir).transform(vectors)
        score = vector_to_array("probability")[1]
        threshold = 0.5
    elif model_name == "decision_tree":
        scored = (
            RandomForestClassificationModel.load(f"{model_dir}/tree")
            .transform(vectors)
            .withColumn("leaf", vector_to_array("leaves")[0].cast("int"))
            # Safe to broadcast: one row per leaf is smaller than the tree that every task already receives.
            .join(broadcast(spark.read.parquet(f"{model_dir}/leaf_scores")), "leaf")
        )
        score, threshold = col("score"), 0.5
    else:
        scored = LinearModel.load(spark, model_dir).score(
            df, feature_array(df, CORE_COLUMNS)
        )
        score, threshold = col("margin"), 0.0
    prediction = (score > threshold).cast("int").alias("prediction")
    return scored.select(
        lit(model_name).alias("model"),
        *PANEL_KEY,
        "alarm",
        score.alias("score"),
        prediction,
    )


def tuned_model_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime = TRAINING_START,
    cut_off: datetime | None = None,
    boosting: dict = TUNED_BOOSTING,
    tree_grid: dict[str, list] = TREE_GRID,
) -> DataFrame:
    """Tune and save three models on the hours from ``start`` to ``cut_off``, then load them and score the next week.

    The holdout defaults to the panel's last week. A model is skipped if its search has too few hours for any fold.
    """
    store_dir = store_dir or store.create_scratch_dir(spark)
    holdout_end = cut_off and clock.datetime_to_epoch_hour(cut_off) + HOLDOUT_HOURS
    split_df = split_holdout(
        core_panel_by_week(spark, data_dir, store_dir), holdout_end
    )
    is_recent = col("utc_hour") >= clock.utc_datetime(
        clock.datetime_to_epoch_hour(start)
    )
    train = split_df.where((col("role") == "train") & is_recent)
    test = split_df.where(col("role") == "test")
    if train.isEmpty():
        raise ValueError("There are no rows to train on.")

    thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            "decision_tree": pool.submit(
                thread_target(tune_tree), train, store_dir, tree_grid, SHARED_FOLDS
            ),
            "linear_svc": pool.submit(thread_target(tune_svc), train, store_dir),
        }
        with store.new_version(spark, f"{store_dir}/tuned_boosting") as model_dir:
            fit_boosted(
                build_training_sets(train, "weight"), build_boosting_config(boosting)
            ).save(model_dir)
    best_params = {"boosted_trees": boosting}
    for name, future in futures.items():
        if best := future.result().where(col("place") == 1).first():
            best_params[name] = best.asDict()

    scored = reduce(
        DataFrame.unionByName,
        [score_tuned_model(test, store_dir, name) for name in best_params],
    ).checkpoint()
    for metrics in evaluate_predictions(scored, ["model"]).collect():
        log.info(
            "Tuned model with %s: %s.", best_params[metrics.model], metrics.asDict()
        )
    return scored


# Feature importance


def get_top_features(
    spark: SparkSession, weights: dict[str, Sequence[float]], count: int
) -> DataFrame:
    """Return each model's top ``count`` features by absolute weight, given weights in CORE_FEATURE_NAMES order."""
    rows = [
        (model, feature, float(weight))
        for model, vector in weights.items()
        for feature, weight in zip(CORE_FEATURE_NAMES, vector, strict=True)
    ]
    rank_window = Window.partitionBy("model").orderBy(F.abs("weight").desc(), "feature")
    return (
        spark.createDataFrame(rows, "model string, feature string, weight double")
        .select(
            "model", row_number().over(rank_window).alias("place"), "feature", "weight"
        )
        .where(col("place") <= count)
    )


def top_feature_weights(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top features of a logistic regression (by coefficient) and a decision tree (by impurity decrease)."""
    panel = core_panel_by_week(spark, data_dir)
    train = assemble_weighted_vectors(
        panel.withColumn("role", lit("train")), "balanced_weight"
    )
    if not (
        fitted := fit_linear_models(
            build_training_sets(panel, "balanced_weight"), LOGISTIC, [1.0]
        )
    ):
        raise ValueError("There are no rows to train on.")
    weights = {
        "logistic": fitted[0][0].coefficients[:-1],
        "tree": DecisionTreeClassifier(**STUDY_TREE_PARAMS)
        .fit(train)
        .featureImportances.toArray(),
    }
    return get_top_features(spark, weights, count)


def model_feature_ranking(
    spark: SparkSession, data_dir: str, count: int = 20, trees: int = STUDY_NUM_TREES
) -> DataFrame:
    """Return the top features of boosted trees (by split count), the tuned SVC and least squares (by coefficient).

    The SVC is skipped if the panel is too short for any fold of its search.
    """
    scratch_dir = store.create_scratch_dir(spark)
    panel = core_panel_by_week(spark, data_dir)
    train = assemble_vectors(panel).select("features", "label")

    with ThreadPoolExecutor() as pool:
        svc_future = pool.submit(
            inheritable_thread_target(spark)(tune_svc), panel, scratch_dir
        )
        config = Boosting(
            trees, learning_rate=0.1, max_depth=6, min_leaf_rows=50, seed=SEED
        )
        boosted = fit_boosted(
            build_training_sets(panel, "weight").withColumn("weight", lit(1.0)), config
        )
    split_feature_ids = boosted.nodes["feature"].drop_null().to_numpy()
    weights = {
        "boosted_trees": np.bincount(
            split_feature_ids, minlength=len(CORE_FEATURE_NAMES)
        )
    }
    if not svc_future.result().isEmpty():
        svc_model = LinearModel.load(
            spark, store.get_current_folder(spark, f"{scratch_dir}/tuned_svc")
        )
        weights["linear_svc"] = svc_model.coefficients[:-1]

    # Standardising a feature only multiplies its least-squares coefficient by its standard deviation.
    num_rows, variances = train.agg(
        F.count("*"), Summarizer.variance(col("features"))
    ).first()
    slopes = (
        LinearRegression(solver="normal", maxIter=1000, tol=1e-12)
        .fit(train)
        .coefficients
    )
    weights["least_squares"] = [
        (
            slope
            if name in UNSCALED_FEATURES and variance
            else slope * math.sqrt(variance * (num_rows - 1) / num_rows)
        )
        for name, slope, variance in zip(
            CORE_FEATURE_NAMES, slopes.toArray(), variances.toArray(), strict=True
        )
    ]
    return get_top_features(spark, weights, count)


def compute_permutation_importance(
    test: DataFrame, model: Model, names: list[str], repeats: int = 5
) -> DataFrame:
    """Compute the mean and standard deviation of the F1 drop when each feature is permuted across the test rows.

    ``test`` must hold the features in the array column ``values``, in the order of ``names``.
    """
    random_order = [xxhash64(lit(SEED), *PANEL_KEY), *PANEL_KEY]
    predictions = model.transform(
        test.withColumn("features", array_to_vector("values"))
    )
    scored = store.checkpoint_to_parquet(
        with_row_number(
            predictions.select(
                *PANEL_KEY, "alarm", "values", col("prediction").alias("before")
            ),
            random_order,
        )
    )
    baseline_counts = scored.groupBy("alarm", col("before").alias("prediction")).count()
    baseline = with_count_metrics(
        confusion_counts(baseline_counts, [], weight="count")
    ).first()

    # Joining two random orderings on row number gives a global permutation. All features share one permutation per
    # repeat, and only rows whose value changes are rescored. Each repeat is numbered without the feature values.
    repeat_id = explode(sequence(lit(1), lit(repeats)))
    num_partitions = max(
        test.sparkSession.sparkContext.defaultParallelism,
        math.ceil(baseline.cases / ROWS_PER_PARTITION),
    )
    repeated_keys = scored.select(
        *PANEL_KEY, col("place").alias("giver"), repeat_id.alias("repeat")
    )
    target_df = (
        scored.drop(*PANEL_KEY)
        .repartition(num_partitions, "place")
        .hint("shuffle_hash")
    )
    source_df = (
        with_row_number(
            repeated_keys,
            [xxhash64(lit(SEED), "repeat", *PANEL_KEY), *PANEL_KEY],
            by=["repeat"],
        )
        .join(
            scored.select(
                col("place").alias("giver"), col("values").alias("given")
            ).hint("merge"),
            "giver",
        )
        .select("place", "repeat", "given")
        .repartition(num_partitions, "place")
    )
    position = col("position")
    values = col("values")
    permuted = concat(
        F.slice(values, 1, position),
        array("value"),
        F.slice(values, position + 2, len(names)),
    )
    changed_df = (
        target_df.join(source_df, "place")
        .select(
            "repeat",
            "alarm",
            "before",
            values,
            posexplode("given").alias("position", "value"),
        )
        .where(col("value") != values[position])
        .select(
            "position",
            "repeat",
            "alarm",
            "before",
            array_to_vector(permuted).alias("features"),
        )
    )
    rescored = (
        model.transform(changed_df)
        .groupBy("position", "repeat", "alarm", "before", "prediction")
        .count()
    )

    # Each trial starts from the baseline counts; a rescored row counts -1 for its old prediction and +1 for the new.
    decrement = struct(
        col("before").alias("prediction"), (-col("count")).alias("count")
    )
    deltas = rescored.select(
        "position",
        "repeat",
        "alarm",
        inline(array(decrement, struct("prediction", "count"))),
    )
    trial_counts = (
        baseline_counts.withColumn(
            "position", explode(sequence(lit(0), lit(len(names) - 1)))
        )
        .withColumn("repeat", repeat_id)
        .unionByName(deltas)
    )

    f1_drop = baseline.f1 - col("f1")
    mean = col("importance_mean")
    percent = try_divide(100 * mean, F.sum(F.abs(mean)).over(Window.partitionBy()))
    return (
        with_count_metrics(
            confusion_counts(trial_counts, ["position", "repeat"], weight="count")
        )
        .groupBy("position")
        .agg(
            avg(f1_drop).alias("importance_mean"),
            stddev_pop(f1_drop).alias("importance_std"),
        )
        .select(
            get(lit(names), "position").alias("feature"),
            lit(baseline.cases).cast("long").alias("test_rows"),
            lit(baseline.f1).alias("baseline_f1"),
            "importance_mean",
            "importance_std",
            coalesce(F.round(percent, 2), lit(0.0)).alias("importance_pct"),
        )
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, trees: int = STUDY_NUM_TREES
) -> DataFrame:
    """Measure how much the model's F1 on the holdout week drops when each feature is permuted."""
    model, holdout = holdout_model(core_panel_by_week(spark, data_dir), trees)
    test = holdout.select(
        *PANEL_KEY, "alarm", feature_array(holdout, CORE_COLUMNS).alias("values")
    )
    return compute_permutation_importance(test, model, CORE_FEATURE_NAMES)


JOBS = [
    boosted_trees_validation,
    decision_tree_validation,
    random_forest_validation,
    linear_svc_random_split,
    training_setup_comparison,
    boosted_trees_grid_search,
    decision_tree_grid_search,
    logistic_regression_search,
    linear_svc_search,
    squared_hinge_svc_fit,
    tuned_model_scoring,
    top_feature_weights,
    model_feature_ranking,
    permutation_importance,
]
