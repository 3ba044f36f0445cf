"""Activity history filters and skew handling."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbline.operators.lookup import skew_safe_join
from ebbline.sources.scratch import checkpoint

HEAVY_ROWS = 50_000
# Up to this many skewed keys use an isin filter that is pushed down to the scan; larger sets use a join.
MAX_ISIN_KEYS = 100
KEY_BYTES = 16

log = logging.getLogger(__name__)


def filter_valid_rows(activity: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer key and transaction date."""
    return activity.filter(
        col("customer_key").isNotNull() & col("transaction_date").isNotNull()
    )


def filter_before_cutoff(activity: DataFrame, cutoff: date) -> DataFrame:
    """Keep rows dated strictly before the cutoff, so the target period does not leak into training."""
    return activity.filter(col("transaction_date") < lit(cutoff))


def training_rows(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return the valid rows before the cutoff."""
    return filter_valid_rows(filter_before_cutoff(activity, cutoff))


def log_retained_rows(n_rows: int, cutoff: date) -> None:
    """Log the number of rows retained after applying the cutoff."""
    log.info("The cutoff %s keeps %d rows", cutoff, n_rows)


def global_max_date(rows: DataFrame, column: str) -> Column:
    """Return the maximum date in ``column`` across all rows, as a scalar subquery."""
    return rows.agg(F.max(column)).scalar()


@dataclass(frozen=True)
class SkewSplit:
    """Rows of customers that fit in one task (``ordinary``) and of skewed customers, if any (``heavy``)."""

    ordinary: DataFrame
    heavy: DataFrame | None


def split_skewed_customers(
    history: DataFrame, row_counts: DataFrame | None = None
) -> SkewSplit:
    """Split out customers with more than ``HEAVY_ROWS`` rows, such as pooled shop accounts.

    Counting reads only the key column and gives a hard bound on the rows one task holds per unskewed customer.
    Pass ``row_counts`` if each customer's ``count`` is already available.
    """
    row_counts = (
        history.groupBy("customer_key").count() if row_counts is None else row_counts
    )
    skewed_keys = row_counts.filter(col("count") > HEAVY_ROWS).select("customer_key")
    collected_keys = [
        key for (key,) in skewed_keys.orderBy("customer_key").take(MAX_ISIN_KEYS + 1)
    ]
    if not collected_keys:
        return SkewSplit(history, None)
    if len(collected_keys) <= MAX_ISIN_KEYS:
        is_skewed = col("customer_key").isin(collected_keys)
        return SkewSplit(history.filter(~is_skewed), history.filter(is_skewed))
    skewed_keys = checkpoint(skewed_keys)
    key_bytes = skewed_keys.count() * KEY_BYTES
    return SkewSplit(
        ordinary=skew_safe_join(
            history, skewed_keys, ["customer_key"], key_bytes, "left_anti"
        ),
        heavy=skew_safe_join(
            history, skewed_keys, ["customer_key"], key_bytes, "left_semi"
        ),
    )


def filter_by_customers(history: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return all rows of the customers in ``row_counts``, using its ``count`` to avoid a skewed join."""
    split = split_skewed_customers(history, row_counts)
    unskewed = split.ordinary.join(row_counts, "customer_key", "left_semi")
    return unskewed if split.heavy is None else unskewed.unionByName(split.heavy)
