import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ebbline.functions.scalars import seeded_hash
from ebbline.operators.sampling import (
    sample_by_customer,
    sample_exact_rows,
    find_values_at_ranks,
    held_out,
    stratified_fold,
)
from ebbline.plans import intake, labels
from ebbline.sources.tables import read_table


def make_labelled_customers(spark, num_retained, num_churned):
    keys_df = spark.range(num_retained + num_churned)
    return keys_df.select(
        col("id").alias("customer_key"), (col("id") < num_churned).alias("has_churned")
    )


def collect_row_ids(df):
    return {row.row_id for row in df.select("row_id").collect()}


@pytest.mark.parametrize("spread", [True, False])
def test_values_at_ranks_match_sorted_reference(spark, spread):
    df = spark.range(-10_000, 10_000)
    sort_key = seeded_hash("id", 1, "test") if spread else col("id")
    sorted_values = sorted(value for (value,) in df.select(sort_key).collect())
    ranks = [1, 2, 777, 10_001, 19_999, 20_000]
    assert find_values_at_ranks(df, sort_key, ranks) == {
        rank: sorted_values[rank - 1] for rank in ranks
    }


def test_row_sample_is_exact_size_unbiased_and_deterministic(spark, data_dir):
    activity_df = read_table(spark, data_dir, "activity")
    sample_df = intake.sample_rows(spark, data_dir)
    assert len(collect_row_ids(sample_df)) == sample_df.count() == 10_000
    assert sample_df.exceptAll(activity_df).isEmpty()
    assert collect_row_ids(
        sample_exact_rows(activity_df.repartition(3, "gender"), 10_000)
    ) == collect_row_ids(sample_df)
    assert collect_row_ids(
        sample_exact_rows(activity_df, 10_000, seed=1)
    ) != collect_row_ids(sample_df)
    predicates = ["row_id < 9000", "gender = 'F'", "year(transaction_date) = 2018"]
    fraction_exprs = [f"count_if({predicate}) / count(*)" for predicate in predicates]
    assert list(sample_df.selectExpr(*fraction_exprs).first()) == pytest.approx(
        activity_df.selectExpr(*fraction_exprs).first(), abs=0.025
    )


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (1, 1), (50, 50), (51, 50)])
def test_sample_size_edge_cases(spark, size, expected):
    assert sample_exact_rows(spark.range(50).toDF("row_id"), size).count() == expected


def test_customer_sample_keeps_full_history(spark, data_dir):
    activity_df = read_table(spark, data_dir, "activity")
    all_counts = dict(activity_df.groupBy("customer_key").count().collect())
    sampled_counts = dict(
        intake.sample_customers(spark, data_dir)
        .groupBy("customer_key")
        .count()
        .collect()
    )
    assert None not in sampled_counts and sampled_counts.items() <= all_counts.items()
    assert abs(len(sampled_counts) - len(all_counts) / 10) <= 1.5 * math.sqrt(
        len(all_counts)
    )
    assert collect_row_ids(
        sample_by_customer(activity_df, 0.1, seed=1)
    ) != collect_row_ids(sample_by_customer(activity_df, 0.1))
    assert sample_by_customer(activity_df, 0).isEmpty()
    assert (
        sample_by_customer(activity_df, 1).count()
        == activity_df.count() - all_counts[None]
    )


@pytest.mark.parametrize(
    ("customers", "share", "expected"),
    [(15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7), (0, 0.5, 0)],
)
def test_holdout_size_is_rounded_up(spark, customers, share, expected):
    customers_df = make_labelled_customers(spark, customers, 0)
    assert customers_df.where(held_out(customers_df, share)).count() == expected


def test_holdout_and_tuning_splits_have_exact_sizes_and_respect_seed(spark, messy_dir):
    baseline, same_seed, other_seed = (
        labels.train_test_split(spark, messy_dir, seed=seed)
        .orderBy("customer_key")
        .toPandas()
        for seed in (42, 42, 7)
    )
    assert baseline.is_test.sum() == math.ceil(len(baseline) / 5)
    assert baseline.is_tuning_test.sum() == math.ceil(4 * len(baseline) / 5)
    assert baseline.equals(same_seed) and not baseline.is_test.equals(
        other_seed.is_test
    )


@pytest.mark.parametrize(
    ("stayers", "churners", "folds"), [(1003, 498, 5), (7, 2, 5), (0, 9, 2), (3, 3, 4)]
)
def test_folds_are_balanced_per_label_and_overall(spark, stayers, churners, folds):
    customers_df = make_labelled_customers(spark, stayers, churners)
    assignments = customers_df.withColumn(
        "fold", stratified_fold(customers_df, folds)
    ).collect()
    for label_values in ([True], [False], [True, False]):
        sizes = Counter(
            row.fold for row in assignments if row.has_churned in label_values
        )
        assert set(sizes) <= set(range(folds))
        assert (
            max(sizes[fold] for fold in range(folds))
            - min(sizes[fold] for fold in range(folds))
            <= 1
        )


def test_folds_are_independent_of_partitioning(spark, messy_dir):
    folds_df = labels.stratified_folds(spark, messy_dir, folds=3)
    repartitioned_df = folds_df.repartition(5, "fold")
    assert repartitioned_df.where(
        col("fold") != stratified_fold(repartitioned_df, 3)
    ).isEmpty()


def test_rejects_invalid_arguments(spark):
    df = make_labelled_customers(spark, 3, 3)
    for invalid_call in (
        lambda: held_out(df, 1.5),
        lambda: stratified_fold(df, 1),
        lambda: sample_exact_rows(df, -1),
    ):
        with pytest.raises(ValueError):
            invalid_call()
