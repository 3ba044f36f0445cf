"""Running totals for groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ebbline.sources.scratch import materialise


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size and add the partition id as ``slice_no``.

    Range partitioning samples its boundaries, so the result is materialised to keep the slices stable
    across downstream steps and retries.
    """
    return materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice_no", spark_partition_id()
        )
    )


def join_per_slice(
    sliced_df: DataFrame, slice_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join one row per group and slice, reusing the shuffle required by a window over the slices."""
    return sliced_df.join(slice_stats.hint("shuffle_hash"), [*keys, "slice_no"])


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<col>`` and the group total ``total_<col>`` for each value column.

    The keys must not be null. Each slice is summed independently and offset by the total of the preceding
    slices, so window size is bounded by the slice size or the number of slices.
    """
    sliced_df = assign_range_slices(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    slice_totals = sliced_df.groupBy(*keys, "slice_no").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets = slice_totals.select(
        *keys,
        "slice_no",
        *(
            (F.sum(c).over(group_window.orderBy("slice_no")) - col(c)).alias(
                f"before_{c}"
            )
            for c in value_cols
        ),
        *(F.sum(c).over(group_window).alias(f"total_{c}") for c in value_cols),
    )
    running_window = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_per_slice(sliced_df, offsets, keys)
        .withColumns(
            {
                f"running_{c}": col(f"before_{c}") + F.sum(c).over(running_window)
                for c in value_cols
            }
        )
        .drop("slice_no", *(f"before_{c}" for c in value_cols))
    )
