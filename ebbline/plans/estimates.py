"""Approximate aggregations that use mergeable sketches to trade some accuracy for a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)

from ebbline.functions.scalars import finite_or_null
from ebbline.operators.binning import NUM_BINS
from ebbline.operators.curves import sketched_precision_recall
from ebbline.operators.history import filter_valid_rows
from ebbline.operators.numeric import compute_approx_quantiles
from ebbline.operators.scores import filter_labelled_scores
from ebbline.plans.features import filled_features, training_history, unfilled_features
from ebbline.rules import DEFAULT_RULES, ChurnRules
from ebbline.schema import NUMERIC_FEATURES
from ebbline.session import create_small_df
from ebbline.sources.tables import read_table

STAKE_SKETCH_ACCURACY = 1000
# 2 ** 14 registers give a standard error of 0.8% in 16 KB.
DISTINCT_SKETCH_BITS = 14
TRAILING_MONTHS = 3


def approx_imputation_medians(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each numeric feature's imputation median, with a relative rank error of at most 0.1%."""
    customers = unfilled_features(spark, data_dir, rules)
    medians = compute_approx_quantiles(customers, [0.5])
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            lit(medians.get(name, [0.0])[0]).alias("fill_value"),
        )
        for name in NUMERIC_FEATURES
    ]
    return customers.agg(array(*feature_structs).alias("features")).select(
        inline("features")
    )


def approx_bin_edges(
    spark: SparkSession,
    data_dir: str,
    bins: int = NUM_BINS,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the inner edges of each feature's equal-frequency bins, with a relative rank error of at most 0.1%."""
    imputed_df = filled_features(spark, data_dir, rules)
    customer_count = imputed_df.count()
    rows = [
        (feature, edge_no, customer_count, edge)
        for feature, edges in compute_approx_quantiles(
            imputed_df, [edge_no / bins for edge_no in range(1, bins)]
        ).items()
        for edge_no, edge in enumerate(edges, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, edge_no int, customers bigint, edge double"
    )


def approx_median_stake(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each customer's median stake in one scan, using a sketch whose size is independent of row count."""
    stake = finite_or_null(col("bet_amount"))
    return (
        training_history(spark, data_dir, rules)
        .groupBy("customer_key")
        .agg(
            count(stake).alias("n_values"),
            percentile_approx(stake, 0.5, STAKE_SKETCH_ACCURACY).alias(
                "median_bet_amount"
            ),
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month and trailing three-month window by merging monthly HLL sketches."""
    monthly_sketches = (
        filter_valid_rows(read_table(spark, data_dir, "activity"))
        .groupBy(trunc("transaction_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("customer_key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    is_reporting_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn(
            "months_later", explode(lit(list(range(TRAILING_MONTHS))))
        )
        .groupBy(add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_reporting_month, col("n_rows"))).alias("n_rows"),
            F.max(when(is_reporting_month, hll_sketch_estimate("sketch"))).alias(
                "active_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_3_months"),
        )
        .filter(col("n_rows").isNotNull())
    )


def approx_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point precision-recall curve per model, small enough to plot regardless of input size."""
    return sketched_precision_recall(
        filter_labelled_scores(read_table(spark, data_dir, "score_log"))
    )
