"""Performance regression tests for comparing two model versions on synthetic customers."""

import numpy as np
import pytest

from ebbline.models import nodes, tree_tasks
from ebbline.models.settings import ExtraTrees
from ebbline.operators import customers, history
from ebbline.plans.features import training_history
from ebbline.rules import DEFAULT_RULES
from tests.support import assert_same_rows
from tests.test_tree_costs import grow_trees, make_synthetic_sample


@pytest.mark.parametrize(
    "features", [customers.MODEL_INPUTS, ["transaction_count"]], ids=len
)
def test_cached_summary_matches_uncached_across_dates_and_histories(
    spark, messy_dir, monkeypatch, features
):
    monkeypatch.setattr(history, "HEAVY_ROWS", 100)
    activity_df = training_history(spark, messy_dir)
    previous_rules = DEFAULT_RULES.a_period_earlier()
    pre_cutoff_df = history.filter_before_cutoff(activity_df, previous_rules.cutoff)
    cases = [
        (activity_df, DEFAULT_RULES.as_of),
        (activity_df, previous_rules.as_of),
        (pre_cutoff_df, previous_rules.as_of),
    ]
    with customers.cache_summaries():
        cached_summaries = [
            customers.summarise_customers(*case, features) for case in cases
        ]
    for case, summary_df in zip(cases, cached_summaries, strict=True):
        assert_same_rows(
            summary_df.toArrow(),
            customers.summarise_customers(*case, features).toArrow(),
        )


def test_unbalanced_tree_traversal_skips_lookups_on_dominant_path():
    class LookupCountingArray(np.ndarray):
        def take(self, indices):
            lookup_counts.append(len(indices))
            return np.asarray(self).take(indices)

    *columns, values = make_synthetic_sample(9_000)
    values = np.exp(np.random.default_rng(3).normal(scale=3, size=values.shape)).astype(
        "f4"
    )
    paths = nodes.DecisionPaths(
        tree_tasks.to_node_array(grow_trees((*columns, values), ExtraTrees(trees=1)))
    )
    lookup_counts = []
    (leaves,), (subset_leaves,) = next(
        paths.descend(values.view(LookupCountingArray))
    ), next(paths.descend(values[:, :900]))
    assert sum(lookup_counts) < 3 * len(leaves) and np.array_equal(
        leaves[:900], subset_leaves
    )
