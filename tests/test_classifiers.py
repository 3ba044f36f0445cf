"""Test the classifiers on synthetic customers whose labels follow a known rule with 10% noise."""

from dataclasses import replace

import numpy as np
import pytest

from ebbline.errors import DataCheckError
from ebbline.models import logistic, tree_tasks, trees
from ebbline.models.classifiers import CLASSIFIERS, fit_classifier
from ebbline.models.examples import Candidate, cache_examples
from ebbline.models.nodes import (
    LEAF,
    NODE_IDS_PER_TREE,
    STATS_FIELD_BITS,
    TreeConfig,
    pack_label_stats,
)
from ebbline.models.settings import (
    STUDY_MODELS,
    BoostedTrees,
    ExtraTrees,
    Logistic,
    RandomForest,
    get_production_settings,
    parse_settings,
)
from ebbline.models.trees import TreeModels
from ebbline.sources.paths import HadoopPath
from tests.support import (
    SYNTHETIC_FEATURES,
    assert_same_rows,
    auc,
    make_synthetic_customers,
    make_synthetic_df,
)

KEYS, VALUES, LABELS = make_synthetic_customers(900)
ALL_FEATURES = tuple(range(len(SYNTHETIC_FEATURES)))
EXTRA_TREES = ExtraTrees(trees=12, impurity="entropy", feature_share=0.8, min_leaf=4)
RANDOM_FOREST = RandomForest(trees=12, feature_share=0.6, min_leaf=3, max_depth=6)
SMALL_MODELS = [
    Logistic(),
    BoostedTrees(trees=4, learning_rate=0.3, max_depth=2),
    RANDOM_FOREST,
    EXTRA_TREES,
]
FOREST_CANDIDATES = [
    Candidate(EXTRA_TREES, ALL_FEATURES, held_out=0),
    Candidate(RANDOM_FOREST, (4, 0, 2)),
]


@pytest.fixture(scope="module")
def examples(spark):
    with cache_examples(
        make_synthetic_df(spark, len(KEYS)), SYNTHETIC_FEATURES, folds=3
    ) as cached:
        yield cached


@pytest.fixture(scope="module")
def forests(examples):
    return TreeModels.grow(examples, FOREST_CANDIDATES)


def get_nodes_by_position(models, model_id=0):
    return {
        divmod(row.node, NODE_IDS_PER_TREE): row
        for row in models.nodes.where(f"model = {model_id}").collect()
    }


def get_decision_path(nodes, tree, values):
    path = [nodes[tree, 1]]
    while (node := path[-1]).feature != LEAF:
        path.append(
            nodes[
                tree,
                2 * (node.node % NODE_IDS_PER_TREE)
                + int(np.float32(values[node.feature]) > node.cut),
            ]
        )
    return path


def probabilities(forests, examples):
    return (
        forests.probabilities(examples.rows, explained=True).drop("features").toArrow()
    )


def weighted_gini_impurity(weights, labels):
    return 2 * weights[labels].sum() * weights[~labels].sum() / weights.sum()


@pytest.mark.parametrize("settings", SMALL_MODELS, ids=lambda settings: settings.family)
def test_model_learns_signal_and_scores_identically_after_reload(
    spark, examples, tmp_path, settings
):
    model = fit_classifier(examples, Candidate(settings, ALL_FEATURES, held_out=0))
    holdout_df = examples.rows.where("fold = 0")
    scored = model.score(holdout_df, "p").toArrow()
    assert scored.num_rows == 300 and all(0 <= p <= 1 for p in scored["p"].to_pylist())
    assert auc(scored["has_churned"], scored["p"]) > 0.8
    importances = dict(zip(SYNTHETIC_FEATURES, model.importances(), strict=True))
    assert max(importances, key=importances.get) == "signal"
    assert importances["constant"] == 0

    model.write(HadoopPath(spark, tmp_path))
    reloaded = CLASSIFIERS[settings.family].read(HadoopPath(spark, tmp_path))
    assert_same_rows(reloaded.score(holdout_df, "p").toArrow(), scored)
    assert parse_settings(settings.described()) == settings


@pytest.mark.parametrize("settings", SMALL_MODELS, ids=lambda settings: settings.family)
def test_model_trained_on_single_class_predicts_that_class(spark, settings):
    retained_df = make_synthetic_df(spark, 8).where("NOT has_churned")
    with cache_examples(retained_df, SYNTHETIC_FEATURES) as examples:
        scored = (
            fit_classifier(examples, Candidate(settings, ALL_FEATURES))
            .score(retained_df, "p")
            .collect()
        )
    assert scored and all(0 <= row.p < 0.2 for row in scored)


def test_logistic_regression_converges_to_zero_weighted_gradient(examples):
    model = fit_classifier(examples, Candidate(Logistic(), ALL_FEATURES))
    weights = np.where(LABELS, 1 / LABELS.sum(), 1 / (~LABELS).sum())
    residuals = weights * (
        1 / (1 + np.exp(-VALUES @ model.coefficients - model.intercept)) - LABELS
    )
    assert [residuals.sum(), *residuals @ VALUES] == pytest.approx([0] * 6, abs=1e-5)


def test_logistic_regression_handles_linearly_separable_data(spark):
    df = (
        make_synthetic_df(spark, 60)
        .drop("has_churned")
        .selectExpr("*", "features[0] > 0.5 AS has_churned")
    )
    with cache_examples(df, SYNTHETIC_FEATURES) as examples:
        model = fit_classifier(examples, Candidate(Logistic(), ALL_FEATURES))
    assert np.isfinite(model.coefficients).all()
    scored = model.score(df, "p").collect()
    assert all((row.p > 0.5) == row.has_churned for row in scored)
    values, labels, p = (
        np.array([row[name] for row in scored])
        for name in ("features", "has_churned", "p")
    )
    residuals = (p - labels) * np.where(labels, 30 / labels.sum(), 30 / (~labels).sum())
    penalty = logistic.MIN_PENALTY * values.var(axis=0) * model.coefficients
    assert [residuals.sum(), *(residuals @ values + penalty)] == pytest.approx(
        [0] * 6, abs=1e-4
    )


def test_boosting_is_independent_of_partitioning_and_row_order(spark):
    settings = BoostedTrees(
        trees=3, learning_rate=0.3, row_share=0.5, feature_share=0.5, max_depth=2
    )
    df, results = make_synthetic_df(spark, 200), []
    for input_df in (df, df.repartition(7).sortWithinPartitions("features")):
        with cache_examples(input_df, SYNTHETIC_FEATURES) as examples:
            results.append(
                fit_classifier(examples, Candidate(settings, ALL_FEATURES))
                .score(df, "p")
                .toArrow()
            )
    assert_same_rows(*results)


def test_boosted_leaf_values_are_newton_steps_scaled_by_learning_rate(examples):
    settings = replace(STUDY_MODELS["gb"], row_share=1.0)
    model = fit_classifier(examples, Candidate(settings, ALL_FEATURES))
    nodes = get_nodes_by_position(model.trees)
    log_odds = np.full(len(KEYS), np.log(LABELS.sum() / (~LABELS).sum()))
    assert {tree for tree, _ in nodes} == set(range(79))
    for tree in range(78):
        leaf_ids, p = np.array(
            [get_decision_path(nodes, tree, row)[-1].node for row in VALUES]
        ), 1 / (1 + np.exp(-log_odds))
        for leaf, mask in (
            (nodes[divmod(leaf_id, NODE_IDS_PER_TREE)], leaf_ids == leaf_id)
            for leaf_id in set(leaf_ids)
        ):
            assert leaf.customers == mask.sum() >= 35
            newton_step = (LABELS - p)[mask].sum() / (p * (1 - p))[mask].sum()
            assert leaf.value == pytest.approx(0.0263 * newton_step, abs=1e-9)
            log_odds[mask] += leaf.value
    scored = model.score(examples.rows, "p").orderBy("customer_key").collect()
    assert [row.p for row in scored] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_boosting_with_near_zero_learning_rate_predicts_base_rate(examples):
    model = fit_classifier(
        examples,
        Candidate(replace(STUDY_MODELS["gb"], learning_rate=1e-9), ALL_FEATURES),
    )
    assert [
        row.p for row in model.score(examples.rows, "p").collect()
    ] == pytest.approx([LABELS.mean()] * 900)
    assert {
        node.customers
        for (tree, position), node in get_nodes_by_position(model.trees).items()
        if position == 1
    } == {678, 900}


@pytest.mark.parametrize("settings", SMALL_MODELS, ids=lambda settings: settings.family)
def test_max_examples_preserves_settings_and_scores_all_customers(spark, settings):
    customers_df = make_synthetic_df(spark, 900)
    with cache_examples(customers_df, SYNTHETIC_FEATURES, max_examples=120) as sample:
        assert (
            sample.size == sample.rows.count() == 120 and sample.everyone.count() == 900
        )
        model = fit_classifier(sample, Candidate(settings, ALL_FEATURES))
    scored = model.score(customers_df, "p").toPandas()
    assert (
        sorted(scored.customer_key) == list(KEYS)
        and auc(scored.has_churned, scored.p) > 0.8
    )
    assert settings.family == "lr" or model.trees.candidates[0].settings == settings


def test_newton_and_lbfgs_solvers_converge_to_same_coefficients(examples, monkeypatch):
    newton_model = fit_classifier(examples, Candidate(Logistic(), ALL_FEATURES))
    monkeypatch.setattr(logistic, "NEWTON_MAX_FEATURES", 0)
    lbfgs_model = fit_classifier(examples, Candidate(Logistic(), ALL_FEATURES))
    assert lbfgs_model.coefficients == pytest.approx(
        newton_model.coefficients, abs=1e-3
    )


def test_trees_and_scores_are_independent_of_partitioning_and_batch_size(
    examples, forests, monkeypatch
):
    expected = probabilities(forests, examples)
    monkeypatch.setattr(tree_tasks, "CHUNK_ROWS", 200)
    monkeypatch.setattr(trees, "GROVE_NODES", forests.nodes.count() // 3)
    chunked_forests = TreeModels.grow(
        replace(examples, rows=examples.rows.repartition(5)), FOREST_CANDIDATES
    )
    assert_same_rows(chunked_forests.nodes.toArrow(), forests.nodes.toArrow())
    assert_same_rows(probabilities(chunked_forests, examples), expected)


def test_holdout_fold_does_not_leak_into_trees(examples):
    candidates = [
        Candidate(settings, ALL_FEATURES, held_out=0) for settings in SMALL_MODELS[1:]
    ]
    scale_expr = (
        "if(fold = 0, transform(features, value -> value * 7), features) AS features"
    )
    perturbed = replace(
        examples,
        rows=examples.rows.selectExpr(
            "customer_key", "has_churned", "fold", scale_expr
        ),
    )
    assert_same_rows(
        *(
            TreeModels.grow(dataset, candidates).nodes.toArrow()
            for dataset in (examples, perturbed)
        )
    )


def test_extra_trees_scores_match_row_by_row_traversal(examples, forests):
    nodes = get_nodes_by_position(forests)
    assert min(row.customers for row in nodes.values()) >= EXTRA_TREES.min_leaf

    scored = (
        forests.probabilities(examples.rows, explained=True)
        .where("model = 0")
        .collect()
    )
    assert {row.fold for row in scored} == {0}
    for row in scored:
        paths, contributions = [
            get_decision_path(nodes, tree, row.features) for tree in range(12)
        ], np.zeros(len(ALL_FEATURES))
        for parent, child in (edge for path in paths for edge in zip(path, path[1:])):
            contributions[parent.feature] += (child.value - parent.value) / 12
        assert row.probability == pytest.approx(
            np.mean([path[-1].value for path in paths])
        )
        assert row.baseline == pytest.approx(np.mean([path[0].value for path in paths]))
        assert row.contributions == pytest.approx(contributions)
    root_thresholds = {nodes[tree, 1].cut for tree in range(12)}
    assert len(root_thresholds) == 12 and not root_thresholds & set(
        np.float32(VALUES).ravel().tolist()
    )


def test_random_forest_splits_maximise_gini_gain(examples):
    settings = RandomForest(trees=1, feature_share=1.0, min_leaf=5, max_depth=3)
    forest = TreeModels.grow(examples, [Candidate(settings, ALL_FEATURES)])
    weights = (
        pack_label_stats(
            TreeConfig(settings, 5), np.array([0]), KEYS, np.zeros(len(KEYS), bool)
        )[0]
        >> STATS_FIELD_BITS
    )
    assert weights.mean() == pytest.approx(1, abs=0.1) and (
        weights == 0
    ).mean() == pytest.approx(1 / np.e, abs=0.05)

    values = np.float32(VALUES)
    node_masks = {1: weights > 0}
    quantiles = np.quantile(values, np.arange(32) / 32, axis=0).T
    for node in forest.nodes.orderBy("node").collect():
        mask = node_masks[node.node]
        assert node.node < 16 and node.customers == mask.sum()
        assert node.value == pytest.approx(
            np.average(LABELS[mask], weights=weights[mask])
        )
        if node.feature != LEAF:
            left_masks = [
                values[:, f] <= np.float32(threshold)
                for f in ALL_FEATURES
                for threshold in quantiles[f]
            ]
            splits = [(mask & left, mask & ~left) for left in left_masks]
            valid_splits = [
                split
                for split in splits
                if min(child.sum() for child in split) >= settings.min_leaf
            ]
            min_impurity = min(
                sum(
                    weighted_gini_impurity(weights[child], LABELS[child])
                    for child in split
                )
                for split in valid_splits
            )
            assert node.gain == pytest.approx(
                weighted_gini_impurity(weights[mask], LABELS[mask]) - min_impurity
            )
            goes_left = values[:, node.feature] <= np.float32(node.cut)
            node_masks |= {
                2 * node.node: mask & goes_left,
                2 * node.node + 1: mask & ~goes_left,
            }


def test_rejects_unknown_models_and_empty_tables(spark):
    with pytest.raises(ValueError, match="lr, gb, etf"):
        get_production_settings("rf")
    with pytest.raises(DataCheckError), cache_examples(
        make_synthetic_df(spark, 0), SYNTHETIC_FEATURES
    ):
        pass
