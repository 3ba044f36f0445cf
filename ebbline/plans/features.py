"""Customer feature jobs, from individual aggregations to the training and scoring matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from ebbline.operators.binning import BIN_COLUMNS, NUM_BINS, QuantileBins
from ebbline.operators.categories import CategoryEncoding, RareLevelMerger
from ebbline.operators.checks import (
    count_missing_values,
    require_complete,
    require_same_customers,
)
from ebbline.operators.customers import (
    VARIANCE_MEASURES,
    customer_levels,
    summarise_customers,
)
from ebbline.operators.gaps import compute_row_gaps
from ebbline.operators.history import training_rows
from ebbline.operators.labels import build_labelled_customers
from ebbline.operators.matrix import build_scoring_matrix, build_training_matrix
from ebbline.operators.numeric import NumericProfile
from ebbline.operators.preprocessing import Preprocessing
from ebbline.rules import DEFAULT_RULES, ChurnRules
from ebbline.schema import NUMERIC_FEATURES
from ebbline.session import run_concurrently, create_small_df
from ebbline.sources.scratch import materialise, resolve_output_dir
from ebbline.sources.state import new_state_version
from ebbline.sources.tables import read_table

BETTING_AGGREGATES = (
    "transaction_count",
    "last_bet_nb",
    "median_bet_amount",
    "median_deposit_nb",
    "mean_deposit_nb",
    "total_deposit_nb",
)


def training_history(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return the activity rows eligible for training."""
    return training_rows(read_table(spark, data_dir, "activity"), rules.cutoff)


def unfilled_features(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's numeric features before imputation, materialised for reuse."""
    return materialise(
        summarise_customers(
            training_history(spark, data_dir, rules), rules.as_of, NUMERIC_FEATURES
        )
    )


def filled_features(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's median-imputed numeric features without saving the fitted state."""
    customers = unfilled_features(spark, data_dir, rules)
    return NumericProfile.fit(customers).fill(customers)


def churn_overview(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's churn label and unscaled activity features."""
    return build_labelled_customers(read_table(spark, data_dir, "activity"), rules)


def customer_profile(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve conflicting attributes to one gender, channel, segment, age and tenure per customer."""
    attribute_columns = [
        "gender",
        "acquisition_channel_id",
        "segment",
        "age",
        "tenure_days",
    ]
    return summarise_customers(
        training_history(spark, data_dir, rules), rules.as_of, attribute_columns
    )


def betting_aggregates(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate bets and deposits per customer, including exact medians and the latest bet count."""
    return summarise_customers(
        training_history(spark, data_dir, rules), rules.as_of, BETTING_AGGREGATES
    )


def activity_variances(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the variance of deposit count, bet amount, bet count and revenue per customer."""
    variance_columns = [f"{measure}_var" for measure in VARIANCE_MEASURES]
    return summarise_customers(
        training_history(spark, data_dir, rules), rules.as_of, variance_columns
    )


def mean_gaps(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's mean days between transactions, over the last three gaps and over all gaps."""
    gap_columns = ["n_gaps", "mean_gap_all", "mean_gap_last3"]
    return summarise_customers(
        training_history(spark, data_dir, rules), rules.as_of, gap_columns
    )


def transaction_gaps(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Number each customer's transactions by date and compute the days since the previous transaction."""
    return compute_row_gaps(training_history(spark, data_dir, rules))


def numeric_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the 14 median-imputed numeric features per customer and save the medians."""
    customers = unfilled_features(spark, data_dir, rules)
    profile = NumericProfile.fit(customers)
    imputed = profile.fill(customers)
    require_complete(imputed, array(*NUMERIC_FEATURES), customers.count())
    _save_state(spark, profile, output_dir)
    return imputed


def feature_checks(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the feature table against the history and report the imputed values per feature."""
    history = training_history(spark, data_dir, rules)
    customers = materialise(summarise_customers(history, rules.as_of))
    preprocessing = Preprocessing.fit(customers, rules)
    categorical = preprocessing.encoding.merge_levels(customers)
    numeric = preprocessing.numeric.fill(customers)
    run_concurrently(
        spark,
        [
            lambda: require_same_customers(
                history.select("customer_key").distinct(), categorical, numeric
            ),
            lambda: require_complete(
                numeric, array(*NUMERIC_FEATURES), preprocessing.customers
            ),
        ],
    )
    return count_missing_values(customers, preprocessing.numeric)


def quantile_bin_edges(
    spark: SparkSession,
    data_dir: str,
    bins: int = NUM_BINS,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each numeric feature's exact quantile bin edges, flagging those kept after deduplication."""
    binner = QuantileBins.fit(filled_features(spark, data_dir, rules), bins)
    rows = [
        (feature, edge_no, edge, is_kept)
        for feature, edges in binner.edges.items()
        for edge_no, (edge, is_kept) in enumerate(
            zip(edges, binner.kept(feature), strict=True)
        )
    ]
    return create_small_df(
        spark, rows, "feature string, edge_no int, edge double, is_kept boolean"
    )


def quantile_bins(
    spark: SparkSession,
    data_dir: str,
    bins: int = NUM_BINS,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Replace each numeric feature with its quantile bin index."""
    imputed = filled_features(spark, data_dir, rules)
    return (
        QuantileBins.fit(imputed, bins)
        .assign(imputed)
        .select("customer_key", *BIN_COLUMNS)
    )


def quantile_bin_indicators(
    spark: SparkSession,
    data_dir: str,
    bins: int = NUM_BINS,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """One-hot encode each numeric feature's quantile bin for use in linear models."""
    imputed = filled_features(spark, data_dir, rules)
    binner = QuantileBins.fit(imputed, bins)
    return binner.assign(imputed).select(
        "customer_key", binner.one_hot().alias("one_hot")
    )


def rare_level_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers per category level, map rare levels to replacements, and save the mapping."""
    merger = RareLevelMerger.fit(
        customer_levels(training_history(spark, data_dir, rules)), rules
    )
    _save_state(spark, merger, output_dir)
    return merger.level_map


def one_hot_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """One-hot encode each customer's gender, channel and segment, and save the level map and columns."""
    customers = materialise(customer_levels(training_history(spark, data_dir, rules)))
    encoding = CategoryEncoding.fit(customers, rules)
    _save_state(spark, encoding, output_dir)
    return encoding.merge_levels(customers).select(
        "customer_key",
        encoding.one_hot().alias("one_hot"),
        encoding.hot_names().alias("hot_features"),
    )


def fit_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit and save all preprocessing state, and return each feature's saved fill value and range."""
    feature_stats = _fit_and_reload(spark, data_dir, output_dir, rules).features
    return create_small_df(
        spark,
        feature_stats,
        "feature string, fill_value double, min_value double, max_value double",
    )


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the labelled matrix of encoded, imputed and scaled features, and save the preprocessing state."""
    matrix, preprocessing = build_training_matrix(
        read_table(spark, data_dir, "activity"), rules
    )
    preprocessing.save(spark, resolve_output_dir(spark, output_dir))
    return matrix.select(
        "customer_key",
        preprocessing.one_hot_part(),
        *preprocessing.numeric_part(),
        "has_churned",
    )


def scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build scoring features from the saved training state, with no cutoff or refitting on the scoring data."""
    preprocessing = _fit_and_reload(spark, data_dir, output_dir, rules)
    matrix = build_scoring_matrix(
        read_table(spark, data_dir, "scoring_activity"), preprocessing
    )
    return matrix.select(
        "customer_key", preprocessing.one_hot_part(), *preprocessing.numeric_part()
    )


def _save_state(
    spark: SparkSession, state: RareLevelMerger | NumericProfile, output_dir: str | None
) -> None:
    with new_state_version(spark, resolve_output_dir(spark, output_dir)) as version_dir:
        state.write(version_dir)


def _fit_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None, rules: ChurnRules
) -> Preprocessing:
    state_dir = resolve_output_dir(spark, output_dir)
    Preprocessing.fit(churn_overview(spark, data_dir, rules), rules).save(
        spark, state_dir
    )
    return Preprocessing.load(spark, state_dir)
