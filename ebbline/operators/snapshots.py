"""Point-in-time features and labels for multiple cutoffs, computed in one pass over the history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lead,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from ebbline.operators.gaps import RECENT_ROWS, mean_gap
from ebbline.operators.history import filter_valid_rows
from ebbline.operators.labels import is_churned
from ebbline.rules import HORIZON_DAYS, INACTIVE_DAYS


def build_cutoff_snapshots(
    activity: DataFrame,
    cutoffs: Sequence[date],
    inactive_days: int = INACTIVE_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one row per cutoff and customer seen before it, with features from pre-cutoff rows only.

    A customer's running totals after an active day are valid for every cutoff until their next active day,
    so the history is not duplicated per cutoff.
    """
    day = col("transaction_date")
    next_date = col("next_date")
    cutoff = col("cutoff")
    cutoffs = sorted(set(cutoffs))
    history = filter_valid_rows(activity).filter(
        day <= lit(cutoffs[-1] + timedelta(days=horizon_days))
    )
    latest_dates = history.agg(
        *(F.max(when(day < lit(cutoff_date), day)) for cutoff_date in cutoffs)
    ).first()
    latest_date = lit(list(latest_dates)).cast("array<date>")[col("cutoff_no")]
    n_rows = col("transaction_count")
    return (
        _compute_daily_running_totals(history)
        .select("*", posexplode(lit(cutoffs)).alias("cutoff_no", "cutoff"))
        .filter((day < cutoff) & (next_date.isNull() | (next_date >= cutoff)))
        .select(
            "cutoff",
            "customer_key",
            "transaction_count",
            "total_deposit_nb",
            mean_gap(col("first_date"), day, n_rows).alias("mean_gap_all"),
            mean_gap(col("recent_start"), day, least(n_rows, lit(RECENT_ROWS))).alias(
                "mean_gap_last3"
            ),
            is_churned(day, latest_date, inactive_days).alias("has_churned"),
            (next_date.isNull() | (datediff(next_date, cutoff) > horizon_days)).alias(
                "has_churned_forward"
            ),
        )
    )


def _compute_daily_running_totals(history: DataFrame) -> DataFrame:
    """Compute running totals and the start date of the last three transaction gaps, per customer and active day.

    Rows are pre-aggregated by day, so the number of days bounds the window size even for a pooled account.
    """
    day = col("transaction_date")
    daily_df = history.groupBy("customer_key", day).agg(
        count("*").alias("n_rows"), zeroifnull(F.sum("deposit_nb")).alias("deposits")
    )
    date_window = Window.partitionBy("customer_key").orderBy(day)
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    first_date = F.min(day).over(running_window)
    trailing_counts = accumulate(
        F.lag("n_rows", lag).over(date_window) for lag in range(RECENT_ROWS)
    )
    start_dates = (
        when(n >= RECENT_ROWS, F.lag(day, lag).over(date_window))
        for lag, n in enumerate(trailing_counts)
    )
    return daily_df.select(
        "customer_key",
        day,
        first_date.alias("first_date"),
        coalesce(*start_dates, first_date).alias("recent_start"),
        lead(day).over(date_window).alias("next_date"),
        F.sum("n_rows").over(running_window).alias("transaction_count"),
        F.sum("deposits").over(running_window).alias("total_deposit_nb"),
    )
