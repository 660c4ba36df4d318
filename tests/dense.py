"""Brute-force reference implementations of encoding, fitting and ranking on dense matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from oddsmith import census
from oddsmith.sources.tables import table_path


def read_people(data_dir: str, table: str = "census_records") -> pd.DataFrame:
    """Read a table, cast its categorical columns to strings (``?`` for null) and add ``label``."""
    pdf = pq.read_table(table_path(data_dir, table)).to_pandas(
        integer_object_nulls=True
    )
    for name in pdf.columns.intersection(
        [*census.CATEGORICAL_COLUMNS, *census.GROUP_COLUMNS]
    ):
        pdf[name] = ["?" if value is None else str(value) for value in pdf[name]]
    return pdf.assign(label=(pdf.income == census.HIGH_INCOME) * 1.0)


def complete_rows(pdf: pd.DataFrame, subset: str) -> pd.DataFrame:
    return pdf[pdf.subset == subset].dropna(subset=[*census.NUMERIC_COLUMNS, "income"])


def usable_submissions(
    pdf: pd.DataFrame, levels_from: pd.DataFrame | dict
) -> pd.DataFrame:
    has_known_levels = np.all(
        [pdf[name].isin(levels_from[name]) for name in census.CATEGORICAL_COLUMNS],
        axis=0,
    )
    return (
        pdf[has_known_levels]
        .dropna(subset=[*census.NUMERIC_COLUMNS, "income"])
        .drop_duplicates("submission_id")
    )


def design(
    pdf: pd.DataFrame,
    levels_from: pd.DataFrame | dict,
    crossed: bool = False,
    columns: Sequence[str] = tuple(census.ATTRIBUTE_NAMES),
) -> np.ndarray:
    blocks = []
    for name in columns:
        if name in census.NUMERIC_COLUMNS:
            blocks.append(pdf[[name]].to_numpy(float))
        else:
            levels = np.array(sorted(set(levels_from[name]))[1:], dtype=object)
            blocks.append((pdf[[name]].to_numpy() == levels) * 1.0)
    return with_crosses(blocks) if crossed else np.hstack(blocks)


def with_crosses(blocks: list[np.ndarray]) -> np.ndarray:
    pairs = [(a, b) for i, b in enumerate(blocks) for a in blocks[:i]]
    crosses = [(a[:, :, None] * b[:, None, :]).reshape(len(a), -1) for a, b in pairs]
    return np.hstack(blocks + crosses)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def objective(x: np.ndarray, y, weights, intercept: float, penalty: float) -> float:
    margin = x @ np.asarray(weights) + intercept
    loss = np.mean(np.logaddexp(0, margin) - np.asarray(y) * margin)
    return loss + penalty * np.abs(weights) @ x.std(axis=0, ddof=1)


def _standardize(x: np.ndarray) -> np.ndarray:
    non_constant = x[:, x.min(axis=0) < x.max(axis=0)]
    return (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0, ddof=1)


def optimal_intercept(x: np.ndarray, y, weights) -> float:
    partial_margin = x @ np.asarray(weights)
    low = -1e3
    high = 1e3
    for _ in range(70):
        mid = (low + high) / 2
        too_high = sigmoid(partial_margin + mid).mean() > np.mean(y)
        low, high = (low, mid) if too_high else (mid, high)
    return low


def dual_lower_bound(x: np.ndarray, y, weights, penalty: float) -> float:
    """Return the dual lower bound on the objective, which is tight at the optimal weights."""
    residual = np.asarray(y) - sigmoid(
        x @ np.asarray(weights) + optimal_intercept(x, y, weights)
    )
    max_gradient = np.abs(_standardize(x).T @ residual).max() / len(x)
    dual_probs = np.clip(
        np.asarray(y) - min(1, penalty / max_gradient) * residual, 1e-300, 1 - 1e-16
    )
    return -np.mean(
        dual_probs * np.log(dual_probs) + (1 - dual_probs) * np.log1p(-dual_probs)
    )


def duality_gap(x: np.ndarray, y, weights, intercept: float, penalty: float) -> float:
    """Return an upper bound on how far a model's objective is above the minimum."""
    return objective(x, y, weights, intercept, penalty) - dual_lower_bound(
        x, y, weights, penalty
    )


def min_log_loss(x: np.ndarray, y) -> float:
    """Return the mean log loss that unregularized logistic regression converges to."""
    z, y = np.hstack([_standardize(x), np.ones((len(x), 1))]), np.asarray(y)
    weights = np.zeros(z.shape[1])
    for _ in range(25):
        probs = sigmoid(z @ weights)
        step = np.linalg.lstsq(
            (z.T * probs * (1 - probs)) @ z, z.T @ (y - probs), 1e-12
        )[0]
        candidates = [weights + step / 4**backtracks for backtracks in range(4)]
        weights = min(
            candidates, key=lambda w: np.mean(np.logaddexp(0, z @ w) - y * (z @ w))
        )
    return objective(z, y, weights, 0, 0)


def reference_roc_auc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    num_pos = is_positive.sum()
    return (
        (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2)
        / num_pos
        / (len(ranks) - num_pos)
    )
