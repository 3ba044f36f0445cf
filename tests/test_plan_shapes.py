"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from ebbline.operators import history, lookup
from ebbline.operators.customers import summarise_customers
from ebbline.operators.gaps import get_recent_dates
from ebbline.operators.matrix import build_scoring_matrix, build_training_matrix
from ebbline.plans import features, features_sql, intake, labels
from ebbline.rules import DEFAULT_RULES
from tests.support import POOLED_ACCOUNT, assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_customer_summary_uses_one_shuffle_and_no_python_udfs(
    spark, messy_dir, plan_of
):
    plan = plan_of(
        summarise_customers(
            features.training_history(spark, messy_dir), DEFAULT_RULES.as_of
        )
    )
    assert count_shuffles(plan) == 1
    assert "LessThan(transaction_date,2019-06-27)" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_feature_vectors_are_built_without_interpreted_lambdas(
    spark, messy_dir, plan_of
):
    activity_df = features.training_history(spark, messy_dir)
    preprocessing = build_training_matrix(activity_df).preprocessing
    assert "lambdafunction" not in plan_of(
        build_scoring_matrix(activity_df, preprocessing)
    )


def test_feature_subset_prunes_unused_columns(spark, messy_dir, plan_of):
    plan = plan_of(features.mean_gaps(spark, messy_dir))
    assert "ReadSchema: struct<customer_key:bigint,transaction_date:date>" in plan


def test_skewed_key_is_excluded_from_customer_shuffle(
    spark, messy_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(history, "HEAVY_ROWS", 100)
    split = history.split_skewed_customers(features.training_history(spark, messy_dir))
    assert split.heavy.select("customer_key").distinct().collect() == [
        (POOLED_ACCOUNT,)
    ]
    assert f"Not(EqualTo(customer_key,{POOLED_ACCOUNT}))" in plan_of(split.ordinary)
    summary_df = summarise_customers(
        features.training_history(spark, messy_dir), DEFAULT_RULES.as_of
    )
    assert plan_of(summary_df).count("LessThan(transaction_date,2019-06-27)") == 1
    overview_df = features.churn_overview(spark, messy_dir)
    assert_same_rows(
        overview_df.toArrow(), run_sql(messy_dir, features_sql.CHURN_OVERVIEW)
    )


@pytest.mark.parametrize("wanted", [f"{POOLED_ACCOUNT}, 11, 12", "11, 12"])
def test_customer_filter_keeps_full_history_with_or_without_skewed_key(
    spark, messy_dir, monkeypatch, wanted
):
    monkeypatch.setattr(history, "HEAVY_ROWS", 100)
    activity_df = features.training_history(spark, messy_dir).select(
        "customer_key", "row_id"
    )
    expected_df = activity_df.filter(f"customer_key IN ({wanted})")
    row_counts_df = expected_df.groupBy("customer_key").count()
    assert_same_rows(
        history.filter_by_customers(activity_df, row_counts_df).toArrow(),
        expected_df.toArrow(),
    )


def test_recent_dates_apply_window_limit_before_shuffle(spark, messy_dir, plan_of):
    assert "row_number(), 4, Partial" in plan_of(
        get_recent_dates(features.training_history(spark, messy_dir))
    )


@pytest.mark.parametrize(
    "job", [intake.sample_rows, intake.sample_customers, labels.stratified_folds]
)
def test_sampling_and_fold_assignment_do_not_shuffle(spark, data_dir, plan_of, job):
    assert count_shuffles(plan_of(job(spark, data_dir))) == 0


@pytest.mark.parametrize("beyond_the_limit", [False, True])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, session_settings, plan_of, beyond_the_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lookup.skew_safe_join(
        spark.range(9),
        spark.range(3),
        ["id"],
        lookup.BROADCAST_BYTES + beyond_the_limit,
    )
    assert ("Broadcast" in plan_of(joined_df)) != beyond_the_limit
    assert sorted(joined_df.collect()) == [(0,), (1,), (2,)]
