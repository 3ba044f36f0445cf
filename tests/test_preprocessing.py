import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ebbline.errors import DataCheckError, NotFittedError, SchemaError
from ebbline.operators.binning import QuantileBins
from ebbline.operators.categories import (
    CategoryEncoding,
    RareLevelMerger,
    build_level_map,
)
from ebbline.operators.checks import require_complete, require_same_customers
from ebbline.operators.customers import summarise_customers
from ebbline.operators.matrix import build_holdout_matrix, build_training_matrix
from ebbline.operators.preprocessing import Preprocessing
from ebbline.rules import ChurnRules
from ebbline.schema import ACTIVITY_SCHEMA, NUMERIC_FEATURES, enforce_schema
from ebbline.session import create_small_df
from ebbline.sources.tables import read_table
from tests.support import make_activity_df, assert_same_rows, collect_by_key

DAY = date(2019, 1, 1)


def make_customers(spark, gender_counts):
    rows = [
        (gender, None, None)
        for gender, count in gender_counts.items()
        for _ in range(count)
    ]
    return create_small_df(
        spark, rows, "gender string, acquisition_channel_id string, segment string"
    )


@pytest.fixture(scope="module")
def matrix(spark, messy_dir):
    return build_training_matrix(read_table(spark, messy_dir, "activity"))


@pytest.mark.parametrize(
    ("genders", "expected"),
    [
        ({"A": 101, "B": 101}, {"A": ("A", 101), "B": ("B", 101)}),
        ({"A": 101, "B": 100}, {"A": ("A", 101), "B": ("gender_other", 100)}),
        (
            {"A": 101, "B": 30, "C": 20},
            {"A": ("A", 101), "B": ("gender_other", 50), "C": ("gender_other", 50)},
        ),
        ({"A": 101, "B": 30, "C": 19}, dict.fromkeys("ABC", ("A", 150))),
        ({"A": 60, "B": 60}, dict.fromkeys("AB", ("gender_other", 120))),
        ({"B": 10, "A": 10, None: 500}, dict.fromkeys("AB", ("A", 20))),
        (
            {"gender_other": 101, "B": 50},
            dict.fromkeys(["gender_other", "B"], ("gender_other", 151)),
        ),
    ],
)
def test_rare_level_merging_at_count_thresholds(spark, genders, expected):
    level_map = build_level_map(make_customers(spark, genders)).collect()
    assert {
        row.level_name: (row.replacement, row.merged_customers) for row in level_map
    } == expected


def test_one_hot_handles_special_characters_and_encodes_unseen_levels_as_zeros(spark):
    special_levels = ["", "it's \\ ${x} `é`"]
    encoding = CategoryEncoding.fit(
        make_customers(spark, dict.fromkeys(special_levels, 101) | {"rare": 60})
    )
    merged_df = encoding.merge_levels(
        make_customers(
            spark, dict.fromkeys([*special_levels, "rare", "unseen", None], 1)
        )
    )
    assert dict(merged_df.select("gender", encoding.one_hot()).collect()) == {
        special_levels[0]: [1, 0, 0],
        "gender_other": [0, 1, 0],
        special_levels[1]: [0, 0, 1],
        "unseen": [0, 0, 0],
        None: [0, 0, 0],
    }


def test_max_indicators_applies_only_to_encoding_after_rare_level_merging(spark):
    customers_df = make_customers(spark, dict.fromkeys("ABC", 101))
    strict_rules = ChurnRules(DAY, max_indicators=2)
    with pytest.raises(DataCheckError, match="rare_customers"):
        CategoryEncoding.fit(customers_df, strict_rules)
    assert RareLevelMerger.fit(customers_df, strict_rules).level_map.count() == 3
    assert (
        len(
            CategoryEncoding.fit(
                customers_df, ChurnRules(DAY, rare_customers=101, max_indicators=2)
            ).indicators
        )
        == 1
    )


def test_features_are_independent_of_row_order_and_post_cutoff_rows(
    spark, messy_dir, matrix
):
    pre_cutoff_df = read_table(spark, messy_dir, "activity").where(
        "transaction_date < '2019-06-27'"
    )
    shuffled_matrix = build_training_matrix(
        pre_cutoff_df.repartition(5, "bet_nb").sortWithinPartitions("net_revenue")
    )
    assert_same_rows(shuffled_matrix.rows.toArrow(), matrix.rows.toArrow())


def test_holdout_customers_do_not_leak_into_preprocessing(spark, messy_dir):
    holdout = build_holdout_matrix(read_table(spark, messy_dir, "activity"))
    matrix_pdf = holdout.rows.select("is_test", "bet_amount_var").toPandas()
    assert matrix_pdf.is_test.sum() == math.ceil(len(matrix_pdf) / 5)
    assert holdout.preprocessing.customers == (~matrix_pdf.is_test).sum()
    expected = matrix_pdf[~matrix_pdf.is_test].bet_amount_var.median()
    assert holdout.preprocessing.numeric.medians["bet_amount_var"] == pytest.approx(
        expected
    )


def test_variance_is_zero_for_constant_values_and_shift_invariant(spark):
    stakes = {
        1: [0.1] * 70,
        2: [1e9 + 1, 1e9 + 2, 1e9 + 3],
        3: [5.0, math.nan, math.inf],
    }
    rows = [
        {"customer_key": key, "transaction_date": DAY, "bet_amount": x}
        for key, xs in stakes.items()
        for x in xs
    ]
    variances = dict(
        summarise_customers(
            make_activity_df(spark, rows), DAY, ["bet_amount_var"]
        ).collect()
    )
    assert variances == {1: 0.0, 2: pytest.approx(1.0), 3: None}


def test_customer_with_all_null_values_gets_zero_vector(spark):
    result = build_training_matrix(
        make_activity_df(spark, [{"customer_key": 1, "transaction_date": DAY}])
    )
    assert result.preprocessing.feature_names == list(NUMERIC_FEATURES)
    assert result.rows.select(
        result.preprocessing.one_hot_part(), "features"
    ).collect() == [([], [0.0] * 14)]


def test_empty_activity_produces_empty_matrix(spark):
    assert build_training_matrix(make_activity_df(spark, [])).rows.isEmpty()


def test_save_overwrites_existing_state(spark, matrix, tmp_path):
    fitted = matrix.preprocessing
    Preprocessing.fit(matrix.rows.where("customer_key < 50"), ChurnRules(DAY)).save(
        spark, tmp_path
    )
    fitted.save(spark, tmp_path)
    loaded = Preprocessing.load(spark, tmp_path)
    assert (loaded.features, loaded.rules) == (fitted.features, fitted.rules)
    assert_same_rows(
        loaded.encoding.level_map.toArrow(), fitted.encoding.level_map.toArrow()
    )


@pytest.mark.parametrize(
    "piece",
    ["medians.json", "ranges.json", "one_hot_columns.json", "level_map/*.parquet"],
)
def test_load_rejects_state_with_missing_file(spark, matrix, tmp_path, piece):
    matrix.preprocessing.save(spark, tmp_path)
    next(tmp_path.glob(f"*/{piece}")).unlink()
    with pytest.raises(NotFittedError):
        Preprocessing.load(spark, tmp_path)


def test_bin_assignment_for_boundary_and_out_of_range_values(spark):
    bins = QuantileBins(
        dict.fromkeys(NUMERIC_FEATURES, [3.0] * 5) | {"age": [0.0, 1.0, 1.0, 2.0, 4.0]}
    )
    bin_by_age = {-9.0: 0, 0.99: 0, 1 - 1e-9: 1, 1.0: 1, 2.0: 2, 99.0: 2}
    df = create_small_df(
        spark,
        ([age] * 14 for age in bin_by_age),
        ", ".join(f"{name} double" for name in NUMERIC_FEATURES),
    )
    binned = collect_by_key(bins.assign(df), "age")
    assert {age: row.age_bin for age, row in binned.items()} == bin_by_age
    assert {row.tenure_days_bin for row in binned.values()} == {0}


@pytest.mark.parametrize(
    "rows",
    [
        [(1, [1.0]), (1, [2.0])],
        [(1, [1.0])],
        [(1, [1.0]), (2, [None])],
        [(1, [math.nan]), (2, [1.0])],
    ],
)
def test_completeness_check_rejects_duplicate_or_missing_customers_and_missing_values(
    spark, rows
):
    invalid_df = create_small_df(
        spark, rows, "customer_key bigint, features array<double>"
    )
    with pytest.raises(DataCheckError):
        require_complete(invalid_df, col("features"), customers=2)


@pytest.mark.parametrize("keys", [[1], [1, 2, 2], [1, 2, 3]])
def test_feature_tables_must_cover_the_same_customers(spark, keys):
    left_df, right_df = (
        create_small_df(spark, zip(table_keys), "customer_key bigint")
        for table_keys in ([1, 2], keys)
    )
    with pytest.raises(DataCheckError):
        require_same_customers(left_df, right_df)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark):
    invalid_df = (
        make_activity_df(spark, []).drop("gender").withColumn("bet_nb", lit("3"))
    )
    with pytest.raises(
        SchemaError,
        match="gender should be string but is absent; bet_nb should be bigint",
    ):
        enforce_schema(invalid_df, ACTIVITY_SCHEMA)
