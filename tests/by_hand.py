"""Naive reference implementations that several tests use to compute expected results."""

import numpy as np


def _cosine_distance(left, right):
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return round(float(1 - left @ right / norm_product), 9) if norm_product else None


def compute_window_metrics(articles: list[tuple], day: int, window_days: int) -> tuple:
    """Compute the seven topic-window metrics from (day, cluster, vector) rows."""
    current_rows = [row for row in articles if day - window_days <= row[0] < day]
    previous_vectors = [
        row[2]
        for row in articles
        if day - 2 * window_days <= row[0] < day - window_days
    ]
    if not current_rows:
        return 0, None, 0, None, None, None, None
    centroid = np.mean([row[2] for row in current_rows], axis=0)
    distances = [
        d
        for d in (_cosine_distance(np.array(row[2]), centroid) for row in current_rows)
        if d is not None
    ]
    proportions = np.bincount([row[1] for row in current_rows], minlength=10) / len(
        current_rows
    )
    smoothed = (proportions + 1e-10) / (proportions + 1e-10).sum()
    return (
        len(current_rows),
        float(np.mean(distances)) if distances else None,
        int(sum(d >= np.quantile(distances, 0.9) for d in distances)),
        float(-(smoothed * np.log(smoothed)).sum()),
        float(proportions.max()),
        len(current_rows) - len(previous_vectors),
        (
            _cosine_distance(centroid, np.mean(previous_vectors, axis=0))
            if previous_vectors
            else None
        ),
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        sum(labels[scores >= score].mean() for score in scores[labels == 1])
        / max(labels.sum(), 1)
    )


def f1(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    return float(
        2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)
    )


def roc_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive (alarm) example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((pairwise_signs.mean() + 1) / 2) if pairwise_signs.size else None


def build_feature_matrix(pdf, columns) -> np.ndarray:
    """Stack the feature columns of a pandas DataFrame into a matrix, expanding array columns."""
    return np.column_stack([np.stack(pdf[name]) for name in columns]).astype(float)


def assert_trees_match_training_data(nodes, x, y, weights, settings) -> np.ndarray:
    """Validate the trees in ``nodes`` against the training rows and return each row's final margin.

    Every node must match the sums over its rows and respect the limits in ``settings``. No split used elsewhere in
    the same tree may have a higher gain than the chosen split.
    """

    def compute_value_and_score(gradient, hessian):
        shrunk_grad = np.sign(gradient) * np.maximum(np.abs(gradient) - settings.l1, 0)
        return -settings.learning_rate * shrunk_grad / (
            hessian + settings.l2
        ), shrunk_grad**2 / (hessian + settings.l2)

    margins = np.full(len(y), np.log(weights[y == 1].sum() / weights[y == 0].sum()))
    for _, tree in nodes.sort_values(["tree", "node"]).groupby("tree"):
        assert (
            tree["feature"].isna().sum() <= settings.max_leaves
            and tree["node"].max() < 2 << settings.max_depth
        )
        probability = 1 / (1 + np.exp(-margins))
        splits = tree[["feature", "threshold"]].dropna().drop_duplicates()
        row_stats = np.column_stack(
            [
                y**0,
                weights * (probability - y),
                weights * probability * (1 - probability),
            ]
        )
        goes_left = (
            x[:, splits["feature"].astype(int)] <= splits["threshold"].to_numpy()
        )
        node_rows = {1: np.arange(len(y))}
        for node in tree.itertuples():
            rows = node_rows.pop(node.node)
            sums = row_stats[rows].sum(axis=0)
            value, score = compute_value_and_score(*sums[1:])
            actual = np.array([node.row_count, node.gradient, node.hessian, node.value])
            assert np.abs(actual - [*sums, value]).max() < 1e-5
            if np.isnan(node.feature):
                assert len(rows) >= settings.min_leaf_rows
                margins[rows] += node.value
                continue
            left = row_stats[rows].T @ goes_left[rows]
            right = sums[:, None] - left
            gains = (
                compute_value_and_score(*left[1:])[1]
                + compute_value_and_score(*right[1:])[1]
                - score
            )
            best_gain = gains[
                np.minimum(left[0], right[0]) >= settings.min_leaf_rows
            ].max()
            assert abs(node.gain - best_gain) < 1e-5 and node.gain > settings.min_gain
            is_left = x[rows, int(node.feature)] <= node.threshold
            node_rows[2 * node.node], node_rows[2 * node.node + 1] = (
                rows[is_left],
                rows[~is_left],
            )
        assert not node_rows
    return margins
