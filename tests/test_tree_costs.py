"""Tests for the memory and compute cost of tree training and scoring on synthetic customer data."""

import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ebbline.models import nodes, tree_tasks, trees
from ebbline.models.boosting import fit_boosted_trees
from ebbline.models.examples import Candidate, cache_examples
from ebbline.models.growth import HistogramSplitter
from ebbline.models.settings import BoostedTrees, ExtraTrees, RandomForest
from tests.support import SYNTHETIC_FEATURES, assert_same_rows, make_synthetic_df

WIDTH = 24


def make_synthetic_sample(num_rows):
    """Return keys, labels, folds and a feature matrix (16 one-hot, 4 small-count and 4 continuous features)."""
    rng = np.random.default_rng(7)
    one_hot = np.eye(16)[:, rng.integers(16, size=num_rows)]
    features = np.vstack(
        [one_hot, rng.integers(5, size=(4, num_rows)), rng.random((4, num_rows))]
    ).astype("f4", order="C")
    labels = rng.random(num_rows) < 0.2 + 0.4 * features[-1] + 0.3 * features[0]
    return np.arange(num_rows), labels, np.zeros(num_rows, int), features


def grow_trees(sample, settings):
    candidates = [Candidate(settings, tuple(range(WIDTH)))]
    tree_groups = [[(0, range(settings.trees))]]
    (batch,) = tree_tasks.fit_tree_groups(
        SimpleNamespace(value=sample),
        candidates,
        tree_groups,
        [pa.record_batch({"id": [0]})],
    )
    return batch


def test_deep_tree_training_has_bounded_peak_memory():
    sample = make_synthetic_sample(30_000)
    tracemalloc.start()
    try:
        tree = grow_trees(sample, RandomForest(trees=1, feature_share=1.0, bins=65))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(tree) > 5_000 and peak_bytes < 25e6


def test_training_on_high_cardinality_category_has_bounded_peak_memory():
    keys, labels, _, features = make_synthetic_sample(20_000)
    splitter = HistogramSplitter(
        np.vstack([np.eye(300, dtype="f4")[:, keys % 300], features]), 65
    )
    config = nodes.TreeConfig(BoostedTrees(trees=1, min_leaf=30), len(splitter.values))
    tracemalloc.start()
    try:
        tree = fit_boosted_trees(config, np.arange(1), keys, labels, splitter)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(tree) > 500 and peak_bytes < 8e6


@pytest.mark.parametrize("size", [1, 2, 777])
def test_only_non_empty_quantile_bins_are_indexed(size):
    *_, features = make_synthetic_sample(size)
    for feature_values, bin_indices, thresholds in zip(
        features, *nodes.bin_features(features, 33), strict=True
    ):
        bin_edges = np.quantile(feature_values, np.arange(32) / 32).astype("f4")
        non_empty_bins, expected = np.unique(
            bin_edges.searchsorted(feature_values), return_inverse=True
        )
        assert np.array_equal(bin_indices, expected) and np.array_equal(
            thresholds[: len(non_empty_bins) - 1], bin_edges[non_empty_bins[:-1]]
        )


@pytest.mark.parametrize(
    "settings",
    [
        RandomForest(trees=3, feature_share=0.5, impurity="entropy"),
        BoostedTrees(trees=3, row_share=0.7, min_leaf=9),
    ],
    ids=lambda settings: settings.family,
)
def test_histogram_strategies_produce_identical_trees(monkeypatch, settings):
    sample = make_synthetic_sample(2_000)
    monkeypatch.setattr("ebbline.models.growth.CROWDED_VALUES", 10**9)
    row_wise_trees = grow_trees(sample, settings)
    monkeypatch.setattr("ebbline.models.growth.CHUNK_VALUES", 3_000)
    for limit in (0, 1_000):
        monkeypatch.setattr("ebbline.models.growth.CROWDED_VALUES", limit)
        assert grow_trees(sample, settings).equals(row_wise_trees)


def test_extra_trees_node_stats_match_rows_routed_by_splits():
    sample = _, labels, _, features = make_synthetic_sample(500)
    node_masks = {1: np.ones(len(labels), bool)}
    for node in grow_trees(sample, ExtraTrees(trees=1, bootstrap=False)).to_pylist():
        in_node = node_masks[node["node"]]
        goes_right = features[node["feature"]] > np.float32(node["cut"])
        assert (node["customers"], node["value"]) == (
            in_node.sum(),
            pytest.approx(labels[in_node].mean()),
        )
        node_masks |= {
            2 * node["node"]: in_node & ~goes_right,
            2 * node["node"] + 1: in_node & goes_right,
        }


def test_largest_boosted_model_is_scheduled_first_in_dedicated_task(spark):
    small_model = BoostedTrees(trees=5, max_depth=3)
    models = [
        RandomForest(trees=900),
        small_model,
        replace(small_model, trees=400),
        small_model,
    ]
    with cache_examples(make_synthetic_df(spark, 900), SYNTHETIC_FEATURES) as examples:
        tree_groups = trees._assign_tree_groups(
            examples,
            [Candidate(model, examples.all_features) for model in models],
            cores=4,
        )
    assert [model_id for model_id, _ in tree_groups[0]] == [2]
    assigned_trees = sorted(
        (model_id, tree_id)
        for task in tree_groups
        for model_id, tree_ids in task
        for tree_id in tree_ids
    )
    assert assigned_trees == [
        (model_id, tree_id)
        for model_id, settings in enumerate(models)
        for tree_id in range(settings.trees)
    ]


def test_large_batch_traverses_shallow_trees_without_per_row_lookups():
    class ArrayWithoutTake(np.ndarray):
        take = None

    *_, features = sample = make_synthetic_sample(9_000)
    paths = nodes.DecisionPaths(
        tree_tasks.to_node_array(grow_trees(sample, RandomForest(trees=3, max_depth=4)))
    )
    large_batch_leaves, small_batch_leaves = (
        np.vstack([*paths.descend(batch)])
        for batch in (features.view(ArrayWithoutTake), features[:, :900])
    )
    assert np.array_equal(large_batch_leaves[:, :900], small_batch_leaves)


@pytest.mark.parametrize("min_leaf", [1, 9_000])
def test_large_batch_leaf_assignments_match_training_counts(min_leaf):
    *_, features = sample = make_synthetic_sample(9_000)
    tree = tree_tasks.to_node_array(
        grow_trees(sample, ExtraTrees(trees=1, bootstrap=False, min_leaf=min_leaf))
    )
    (leaf_indices,) = next(nodes.DecisionPaths(tree).descend(features))
    assert np.array_equal(
        np.bincount(leaf_indices), tree["customers"] * (tree["feature"] == nodes.LEAF)
    )


@pytest.mark.parametrize(
    "held_out", [(0, 1, 2), (2, 2, 2), (1, None, 2), (None, None, None)], ids=str
)
def test_large_model_scores_match_without_collecting_to_driver(
    spark, monkeypatch, session_settings, held_out
):
    models = [RandomForest(trees=4), ExtraTrees(trees=4), BoostedTrees(trees=3)]
    with cache_examples(
        make_synthetic_df(spark, 600), SYNTHETIC_FEATURES, folds=3
    ) as examples:
        candidates = [
            Candidate(model, (3, 0, 1), fold)
            for model, fold in zip(models, held_out, strict=True)
        ]
        fitted_models = trees.TreeModels.grow(examples, candidates)
        expected = fitted_models.probabilities(examples.rows).toArrow()
        session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
        with monkeypatch.context() as patch:
            patch.setattr(trees, "GROVE_NODES", 100)
            patch.setattr(trees, "BLOCK_VALUES", 500, raising=False)
            patch.setattr(
                type(examples.rows),
                "toArrow",
                lambda _: pytest.fail("the model was collected"),
            )
            scored_df = replace(
                fitted_models, nodes=fitted_models.nodes.repartition(3)
            ).probabilities(examples.rows)
        assert_same_rows(scored_df.toArrow(), expected)
