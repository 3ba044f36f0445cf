"""Per-customer features, updated incrementally from each micro-batch without rescanning history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    flatten,
    product,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ebbline.functions.scalars import finite_or_null
from ebbline.operators.gaps import (
    HISTORY_ORDER,
    latest_dates_array,
    mean_gap,
    mean_recent_gap,
    get_recent_dates,
)
from ebbline.operators.history import filter_valid_rows
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.stored_table import StoredTable
from ebbline.sources.tables import stream_table
from ebbline.streaming.runner import run_available, write_once


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's counts, last bet, bet amount variance and mean gaps as activity arrives."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{base_dir}/customers", "customer_key", keys=["customer_key"]
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        new_df = _summarise(batch_df)
        return (
            _merge_summaries(new_df, table.rows_for(batch_df, "customer_key"))
            if table.version()
            else new_df
        )

    activity = filter_valid_rows(
        stream_table(spark, data_dir, "activity", files_per_batch)
    )
    summaries = run_available(
        activity.select(
            "customer_key", *HISTORY_ORDER, "bet_nb", "bet_amount", "deposit_nb"
        ),
        base_dir,
        lambda batch_df, batch_id: write_once(
            table, batch_id, lambda: compute_updates(batch_df)
        ),
        table,
    )
    return _derive_features(summaries)


def _summarise(activity: DataFrame) -> DataFrame:
    """Aggregate activity into a fixed-size, mergeable summary per customer, from which features are derived."""
    bet_amount = finite_or_null(col("bet_amount"))
    aggregates = activity.groupBy("customer_key").agg(
        count("*").alias("transaction_count"),
        F.min("transaction_date").alias("first_date"),
        F.max(struct(*HISTORY_ORDER, "bet_nb")).alias("last_row"),
        zeroifnull(F.sum("deposit_nb")).alias("total_deposit_nb"),
        count(bet_amount).alias("stakes"),
        zeroifnull(avg(bet_amount)).alias("stake_mean"),
        zeroifnull(var_pop(bet_amount) * count(bet_amount)).alias("stake_scatter"),
        F.min(bet_amount).alias("least_stake"),
        F.max(bet_amount).alias("greatest_stake"),
    )
    return aggregates.join(get_recent_dates(activity), "customer_key")


def _merge_summaries(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge two summaries per customer, combining sums of squared deviations per Chan, Golub and LeVeque (1979)."""
    total_count = F.sum("stakes")
    nonempty_mean = when(col("stakes") > 0, col("stake_mean"))
    delta = zeroifnull(F.max(nonempty_mean) - F.min(nonempty_mean))

    def divide_by_count(numerator: Column) -> Column:
        return zeroifnull(try_divide(numerator, total_count))

    return (
        new_df.unionByName(existing_df)
        .groupBy("customer_key")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_row").alias("last_row"),
            F.sum("total_deposit_nb").alias("total_deposit_nb"),
            total_count.alias("stakes"),
            divide_by_count(F.sum(col("stakes") * col("stake_mean"))).alias(
                "stake_mean"
            ),
            (
                F.sum("stake_scatter")
                + divide_by_count(delta * delta * product("stakes"))
            ).alias("stake_scatter"),
            F.min("least_stake").alias("least_stake"),
            F.max("greatest_stake").alias("greatest_stake"),
            latest_dates_array(flatten(collect_list("recent_dates"))).alias(
                "recent_dates"
            ),
        )
    )


def _derive_features(summaries: DataFrame) -> DataFrame:
    last_date = col("last_row.transaction_date")
    sum_sq_dev = when(col("least_stake") == col("greatest_stake"), 0.0).otherwise(
        col("stake_scatter")
    )
    return summaries.select(
        "customer_key",
        "transaction_count",
        last_date.alias("last_date"),
        col("last_row.bet_nb").alias("last_bet_nb"),
        "total_deposit_nb",
        when(col("stakes") > 1, finite_or_null(sum_sq_dev / (col("stakes") - 1))).alias(
            "bet_amount_var"
        ),
        mean_gap(col("first_date"), last_date, col("transaction_count")).alias(
            "mean_gap_all"
        ),
        mean_recent_gap(col("recent_dates")).alias("mean_gap_last3"),
    )
