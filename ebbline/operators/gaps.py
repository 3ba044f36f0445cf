"""Activity gaps: the number of days between a customer's consecutive rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
)

from ebbline.operators.history import split_skewed_customers
from ebbline.operators.running import join_per_slice, assign_range_slices

RECENT_GAPS = 3
RECENT_ROWS = RECENT_GAPS + 1
HISTORY_ORDER = ("transaction_date", "row_id")


def latest_dates_array(dates: Column) -> Column:
    """Return the dates spanning the last three gaps, in descending order. Duplicates are kept."""
    return F.slice(sort_array(dates, asc=False), 1, RECENT_ROWS)


def mean_gap(first_date: Column, last_date: Column, n_rows: Column) -> Column:
    """Return the mean gap in days between consecutive rows, or null for a single row.

    Consecutive gaps sum to the full date range, so the intermediate rows do not need sorting.
    """
    return try_divide(datediff(last_date, first_date), n_rows - 1)


def mean_recent_gap(recent_dates: Column) -> Column:
    """Return the mean of up to three most recent gaps, given the output of ``latest_dates_array``."""
    return mean_gap(
        array_min(recent_dates), array_max(recent_dates), size(recent_dates)
    )


def get_recent_dates(history: DataFrame) -> DataFrame:
    """Return each customer's ``recent_dates``, scaling to histories of any length.

    Spark applies the ``row_number`` limit within each input partition before the shuffle.
    """
    latest_first = Window.partitionBy("customer_key").orderBy(desc("transaction_date"))
    return (
        history.select(
            "customer_key",
            "transaction_date",
            row_number().over(latest_first).alias("place"),
        )
        .filter(col("place") <= RECENT_ROWS)
        .groupBy("customer_key")
        .agg(latest_dates_array(collect_list("transaction_date")).alias("recent_dates"))
    )


def compute_row_gaps(history: DataFrame) -> DataFrame:
    """Compute each row's sequence number in its customer's history and the days since the previous row."""
    split = split_skewed_customers(
        history.select("row_id", "customer_key", "transaction_date")
    )
    gaps = _add_seq_no_and_gap(split.ordinary, ["customer_key"], lit(0), lit(None))
    return (
        gaps
        if split.heavy is None
        else gaps.unionByName(_compute_skewed_row_gaps(split.heavy))
    )


def _add_seq_no_and_gap(
    df: DataFrame, partition_keys: list[str], offset: Column, boundary_date: Column
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(*HISTORY_ORDER)
    previous_date = coalesce(lag("transaction_date").over(window), boundary_date)
    return df.select(
        "row_id",
        "customer_key",
        "transaction_date",
        (offset + row_number().over(window)).cast("bigint").alias("seq_no"),
        datediff("transaction_date", previous_date).alias("gap_days"),
    )


def _compute_skewed_row_gaps(history: DataFrame) -> DataFrame:
    """Compute gaps per range slice, using the row offset and last date from the preceding slices."""
    partition_keys = ["customer_key", "slice_no"]
    sliced = assign_range_slices(history, ["customer_key"], HISTORY_ORDER)
    slice_window = Window.partitionBy("customer_key").orderBy("slice_no")
    slice_stats = sliced.groupBy(*partition_keys).agg(
        count("*").alias("n_rows"), F.max("transaction_date").alias("last_date")
    )
    offsets = slice_stats.select(
        *partition_keys,
        (F.sum("n_rows").over(slice_window) - col("n_rows")).alias("rows_before"),
        lag("last_date").over(slice_window).alias("date_before"),
    )
    with_offsets = join_per_slice(sliced, offsets, ["customer_key"])
    return _add_seq_no_and_gap(
        with_offsets, partition_keys, col("rows_before"), col("date_before")
    )
