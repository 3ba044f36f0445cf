"""Deterministic samples, splits and folds of exact size.

Each key is hashed with a seed, and a sample of n rows consists of the n smallest hashes. The n-th smallest
is found by counting, so the rows themselves are never sorted or shuffled: membership is a threshold
comparison, independent of input order and partitioning.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from ebbline.functions.scalars import count_true, seeded_hash

SEED = 42
TEST_SHARE = 0.2
TUNING_TEST_SHARE = 0.8

LOWEST_DRAW, HIGHEST_DRAW = -(2**63), 2**63 - 1
BITS_PER_SCAN = 12


def find_values_at_ranks(
    df: DataFrame, hash_col: Column, ranks: Iterable[int]
) -> dict[int, int]:
    """Return the hash value at each given rank. Ranks run from 1 to the row count, in ascending hash order.

    Each scan extends the grouping prefix by twelve bits, so it collects at most 4,096 counts per rank.
    """
    values_by_rank: dict[int, int] = {}
    search_ranges = {rank: (LOWEST_DRAW, HIGHEST_DRAW, 0) for rank in ranks}
    shift = 64
    while search_ranges:
        shift = max(shift - BITS_PER_SCAN, 0)
        in_range = reduce(
            operator.or_,
            (hash_col.between(low, high) for low, high, _ in search_ranges.values()),
        )
        grouped = df.filter(in_range).groupBy(
            shiftright(hash_col, shift).alias("prefix")
        )
        buckets = sorted(
            grouped.agg(F.min(hash_col), F.max(hash_col), F.count("*"))
            .drop("prefix")
            .collect()
        )
        next_ranges = {}
        for rank, (low, high, preceding_count) in search_ranges.items():
            for bucket_min, bucket_max, bucket_size in (
                bucket for bucket in buckets if low <= bucket[0] <= high
            ):
                if preceding_count + bucket_size >= rank:
                    break
                preceding_count += bucket_size
            if bucket_min == bucket_max or preceding_count + bucket_size == rank:
                values_by_rank[rank] = bucket_max
            else:
                next_ranges[rank] = (bucket_min, bucket_max, preceding_count)
        search_ranges = next_ranges
    return values_by_rank


def is_in_bottom_k(df: DataFrame, hash_col: Column, k: int, row_count: int) -> Column:
    """Return a predicate that selects the ``k`` rows, out of ``row_count``, with the smallest hashes."""
    if not 0 < k < row_count:
        return lit(k > 0)
    return hash_col <= find_values_at_ranks(df, hash_col, [k])[k]


def sample_exact_rows(activity: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    if size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")
    return activity.filter(
        is_in_bottom_k(
            activity, seeded_hash("row_id", seed, "rows"), size, activity.count()
        )
    )


def sample_by_customer(
    activity: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each customer with probability ``fraction`` and return their full history."""
    hash_span = int(_to_exact_fraction(fraction) * 2**64)
    is_sampled = (
        seeded_hash("customer_key", seed, "customers") <= LOWEST_DRAW + hash_span - 1
        if hash_span
        else lit(False)
    )
    return activity.filter(col("customer_key").isNotNull() & is_sampled)


def held_out(
    customers: DataFrame, fraction: float, seed: int = SEED, purpose: str = "test"
) -> Column:
    """Return a predicate that selects an unstratified holdout of ``fraction`` of the customers, rounded up."""
    row_count = customers.count()
    hash_col = seeded_hash("customer_key", seed, purpose)
    return is_in_bottom_k(
        customers,
        hash_col,
        math.ceil(_to_exact_fraction(fraction) * row_count),
        row_count,
    )


def stratified_fold(customers: DataFrame, num_folds: int, seed: int = SEED) -> Column:
    """Return each customer's zero-based fold index. Fold sizes differ by at most one per label and overall."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, got {num_folds}")
    hash_col = seeded_hash("customer_key", seed, "folds")
    fold, offset = lit(0), 0
    for label, count in sorted(customers.groupBy("has_churned").count().collect()):
        has_label = col("has_churned") == label
        # Allocate fold sizes round-robin: each label continues from where the previous one stopped.
        fold_sizes = [
            len(range((index - offset) % num_folds, count, num_folds))
            for index in range(num_folds)
        ]
        end_ranks = list(accumulate(fold_sizes[:-1]))
        thresholds = find_values_at_ranks(
            customers.filter(has_label), hash_col, filter(None, end_ranks)
        )
        label_fold = count_true(
            hash_col > thresholds[rank] if rank else lit(True) for rank in end_ranks
        )
        fold, offset = when(has_label, label_fold).otherwise(fold), offset + count
    return fold


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")
    return Fraction(str(fraction))
