"""Stochastic gradient boosting on the log loss (Friedman, 2001 and 2002)."""

from __future__ import annotations

import numpy as np

from ebbline.models import nodes
from ebbline.models.growth import Splitter, TreeLevel

MIN_BASE_RATE = 1e-15
MIN_HESSIAN = 1e-12


def fit_boosted_trees(
    config: nodes.TreeConfig,
    trees: np.ndarray,
    keys: np.ndarray,
    labels: np.ndarray,
    splitter: Splitter,
) -> np.ndarray:
    """Fit a boosted ensemble whose leaf values sum to the log-odds of churn, and return its nodes.

    The initial prediction is the log-odds of the base rate, stored as an extra single-leaf tree. Each tree is fitted
    to the residuals of a subsample of customers. A leaf's value is one Newton step, scaled by the learning rate.
    """
    settings = config.settings
    streams = config.streams("rows", keys)
    base_rate = np.clip(labels.mean(), MIN_BASE_RATE, 1 - MIN_BASE_RATE)
    base_log_odds = nodes.quantise_values(np.log(base_rate / (1 - base_rate)))
    ensemble = [
        np.array(
            [
                (
                    len(trees) * nodes.NODE_IDS_PER_TREE + 1,
                    nodes.LEAF,
                    0,
                    len(keys),
                    base_log_odds,
                    0,
                )
            ],
            nodes.NODE_DTYPE,
        )
    ]
    log_odds = np.full(len(keys), base_log_odds)
    sample_size = max(int(settings.row_share * len(keys)), 1)
    for tree in trees[:, None]:
        draws = nodes.random_integers(streams, tree)
        sampled_rows = np.flatnonzero(
            draws <= np.partition(draws, sample_size - 1)[sample_size - 1]
        )
        probabilities = (1 + np.tanh(log_odds[sampled_rows] / 2)) / 2
        residuals = labels[sampled_rows] - probabilities
        root = TreeLevel(
            tree * nodes.NODE_IDS_PER_TREE + 1,
            np.array([len(sampled_rows)]),
            sampled_rows,
            nodes.pack_residual_stats(residuals),
        )
        tree_nodes = splitter.grow(config, root)
        (leaves,) = next(nodes.DecisionPaths(tree_nodes).descend(splitter.values))
        residual_sums = np.bincount(leaves[sampled_rows], residuals, len(tree_nodes))
        hessian_sums = np.bincount(
            leaves[sampled_rows], probabilities * (1 - probabilities), len(tree_nodes)
        )
        tree_nodes["value"] = nodes.quantise_values(
            settings.learning_rate
            * residual_sums
            / np.maximum(hessian_sums, MIN_HESSIAN)
        )
        log_odds += tree_nodes["value"][leaves]
        ensemble.append(tree_nodes)
    return np.concatenate(ensemble)
