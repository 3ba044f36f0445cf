"""Exact quantiles for groups of any size, without a full sort.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead counts
values in log-scale buckets (cells). The few buckets that contain a target rank are split repeatedly,
until each has at most ``SMALL_CELL`` values, which are then counted by distinct value. Two scans are usually
enough, each further scan narrows a bucket by a factor of ``CELL_DIVISIONS``, and only counts are shuffled.

For each bucket, ``inside`` is its value count, ``low`` and ``high`` are its bounds, ``below`` is the number
of smaller values in its group, and ``n_values`` is the group's total count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, octet_length

from ebbline.operators.lookup import skew_safe_join
from ebbline.sources.scratch import checkpoint

SMALL_CELL = 500_000
CELL_DIVISIONS = 10_000
BUCKET_BYTES = 128

# Eight buckets per power of two. The offset keeps the logarithm positive even for the smallest double,
# so multiplying by the sign mirrors the buckets for negative values.
_LOG_BUCKET_EXPR = (
    "coalesce(int(signum(value) * floor((log2(abs(value)) + 1076) * 8)), 0)"
)


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, parts: int
) -> DataFrame:
    """Compute the quantiles that divide each group's finite, non-null values into ``parts`` equal-frequency bins.

    Returns the keys, which must not be null, ``n_values`` and ``quantiles``: an array of ``parts + 1``
    linearly interpolated values from the minimum to the maximum. Groups without values are omitted.
    Other columns, such as a row id, help distribute equal values across tasks if a join has to be salted.
    """
    positions_expr = (
        f"transform(sequence(0, {parts}), k -> (n_values - 1) * k / {parts})"
    )
    has_target_rank = f"exists({positions_expr}, position -> position > below - 1 AND position < below + inside)"
    values = (
        rows.selectExpr(*keys, f"double({column}) AS value", "hash(*) AS origin")
        .filter("abs(value) < double('infinity')")
        .withColumn("band", expr(_LOG_BUCKET_EXPR))
    )
    buckets = _aggregate_buckets(values, [*keys, "band"]).withColumns(
        {
            "n_values": F.sum("inside").over(Window.partitionBy(*keys)),
            "below": _preceding_count(keys),
        }
    )
    needs_split = True
    while needs_split:
        buckets = checkpoint(buckets.filter(has_target_rank))
        estimated_bytes, max_bucket_size = buckets.agg(
            F.sum(octet_length(concat_ws("", *keys)) + BUCKET_BYTES),
            expr("max(inside) FILTER (WHERE low < high)"),
        ).first()
        if max_bucket_size is None:
            break
        buckets = _split_buckets(buckets, values, keys, estimated_bytes)
        needs_split = max_bucket_size > SMALL_CELL
    return _interpolate_quantiles(buckets.filter(has_target_rank), keys, positions_expr)


def _aggregate_buckets(values: DataFrame, cell: Sequence[str | Column]) -> DataFrame:
    return values.groupBy(*cell).agg(
        *map(expr, ["count(*) AS inside", "min(value) AS low", "max(value) AS high"])
    )


def _preceding_count(partition_keys: Sequence[str]) -> Column:
    return expr(
        f"sum(inside) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY low) - inside"
    )


def _split_buckets(
    cells: DataFrame, values: DataFrame, keys: Sequence[str], estimated_bytes: int
) -> DataFrame:
    """Split each multi-valued bucket into equal-width intervals, or into distinct values if it is small."""
    parent_exprs = (
        f"{name} AS parent_{name}" for name in ("low", "high", "below", "inside")
    )
    parents = cells.filter("low < high").selectExpr(
        *keys, "band", "n_values", *parent_exprs
    )
    joined_df = skew_safe_join(
        values, parents, [*keys, "band"], estimated_bytes
    ).filter("value BETWEEN parent_low AND parent_high")
    interval = (
        f"floor((value - parent_low) / (parent_high - parent_low) * {CELL_DIVISIONS})"
    )
    parent_keys = [*keys, "band", "n_values", "parent_below"]
    children = _aggregate_buckets(
        joined_df,
        [*parent_keys, expr(f"if(parent_inside > {SMALL_CELL}, {interval}, value)")],
    )
    children = children.withColumn(
        "below", col("parent_below") + _preceding_count(parent_keys)
    )
    return cells.filter("low = high").unionByName(children.select(*cells.columns))


def _interpolate_quantiles(
    cells: DataFrame, keys: Sequence[str], positions_expr: str
) -> DataFrame:
    """Interpolate quantiles from the target buckets. Each group has at most two such buckets per quantile."""
    lower, upper = (
        f"array_max(filter(cells, cell -> cell.below <= {round_fn}(position))).low"
        for round_fn in ("floor", "ceil")
    )
    quantile_expr = f"{lower} + ({upper} - {lower}) * (position - floor(position))"
    grouped_df = cells.groupBy(*keys, "n_values").agg(
        expr("collect_list(struct(below, low)) AS cells")
    )
    return grouped_df.selectExpr(
        *keys,
        "n_values",
        f"transform({positions_expr}, position -> {quantile_expr}) AS quantiles",
    )
