"""Data quality checks for the input activity and the output features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from ebbline.errors import DataCheckError
from ebbline.functions.scalars import finite_or_null
from ebbline.operators.history import filter_valid_rows
from ebbline.operators.numeric import NumericProfile
from ebbline.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

STATIC_ATTRIBUTES = ("registration_date", "date_of_birth", *CATEGORICAL_FEATURES)


def audit_activity(activity: DataFrame) -> DataFrame:
    """Count data quality failures at the row, customer-day and customer level."""
    row_checks = {
        "null_key": col("customer_key").isNull(),
        "null_date": col("transaction_date").isNull(),
        "bad_amount": finite_or_null(col("bet_amount")).isNull()
        | finite_or_null(col("net_revenue")).isNull(),
    }
    daily_counts = (
        filter_valid_rows(activity).groupBy("customer_key", "transaction_date").count()
    )
    attribute_conflicts = (
        activity.filter(col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(*((F.min(name) != F.max(name)).alias(name) for name in STATIC_ATTRIBUTES))
    )
    return (
        _count_failures(activity, row_checks)
        .unionByName(_count_failures(daily_counts, {"repeated_day": col("count") > 1}))
        .unionByName(
            _count_failures(
                attribute_conflicts, {f"varying_{n}": col(n) for n in STATIC_ATTRIBUTES}
            )
        )
    )


def count_missing_values(customers: DataFrame, profile: NumericProfile) -> DataFrame:
    """Count the missing values of each numeric feature before and after imputation."""
    feature_stats = [expr(f"""struct(
                '{name}' AS feature,
                count(*) AS customers,
                count_if({name} IS NULL) AS missing_before,
                try_divide(count_if({name} IS NULL), count(*)) AS missing_share,
                count(*) - count_if(abs(filled_{name}) < double('infinity')) AS missing_after
            )""") for name in NUMERIC_FEATURES]
    with_imputed = customers.withColumns(
        {f"filled_{name}": profile.filled(name) for name in NUMERIC_FEATURES}
    )
    return with_imputed.agg(array(*feature_stats).alias("features")).select(
        inline("features")
    )


def require_complete(matrix: DataFrame, values: Column, customers: int) -> None:
    """Raise unless the matrix has ``customers`` rows with unique keys and every element of ``values`` is finite."""
    # array_contains returns null if there is no match and the array has a null. Unlike a lambda, it supports codegen.
    has_nan, has_inf, has_neg_inf = (
        array_contains("checked", value) for value in (math.nan, math.inf, -math.inf)
    )
    has_missing = coalesce(has_nan | has_inf | has_neg_inf, isnotnull("checked")).alias(
        "lacks_value"
    )
    flagged = matrix.select("customer_key", values.alias("checked")).select(
        "customer_key", has_missing
    )
    n_rows, n_keys, n_incomplete = flagged.agg(
        count("*"), count_distinct("customer_key"), count_if("lacks_value")
    ).first()
    if not n_rows == n_keys == customers:
        raise DataCheckError(
            f"expected {customers} customers once each, found {n_keys} in {n_rows} rows"
        )
    if n_incomplete:
        raise DataCheckError(
            f"{n_incomplete} customers still have a missing value after filling"
        )


def require_same_customers(*tables: DataFrame) -> None:
    """Raise unless all tables contain the same customers, each exactly once."""
    keys = (
        table.select("customer_key", lit(index).alias("table"))
        for index, table in enumerate(tables)
    )
    counts_per_table = array(
        *(count_if(col("table") == index) for index in range(len(tables)))
    )
    key_counts = (
        reduce(DataFrame.unionByName, keys)
        .groupBy("customer_key")
        .agg(counts_per_table.alias("times"))
    )
    n_mismatched = key_counts.filter(
        (array_min("times") != 1) | (array_max("times") != 1)
    ).count()
    if n_mismatched:
        raise DataCheckError(
            f"{n_mismatched} customers are absent from a feature table or appear in it twice"
        )


def _count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    check_stats = [
        struct(
            lit(name).alias("check_name"),
            count("*").alias("n_checked"),
            count_if(failed).alias("n_failed"),
        )
        for name, failed in checks.items()
    ]
    return df.agg(array(*check_stats).alias("checks")).select(inline("checks"))
