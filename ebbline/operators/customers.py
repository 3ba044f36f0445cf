"""Aggregate activity history into one feature row per customer.

Most features are simple aggregates, which Spark partially computes before the shuffle. Medians and the
last three gaps need sorted values. An unskewed customer's values are sorted in one task, sharing a single
shuffle with the other aggregates; a skewed customer's values stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from ebbline.functions.scalars import (
    days_since_year_start,
    finite_or_null,
    sample_variance,
    sorted_median,
)
from ebbline.operators.gaps import (
    HISTORY_ORDER,
    latest_dates_array,
    mean_gap,
    mean_recent_gap,
    get_recent_dates,
)
from ebbline.operators.history import split_skewed_customers
from ebbline.operators.quantiles import compute_exact_quantiles
from ebbline.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ebbline.sources.scratch import materialise

DAYS_PER_YEAR = 365.4
VARIANCE_MEASURES = ("deposit_nb", "bet_amount", "bet_nb", "net_revenue")
MEDIAN_SOURCES = {
    "age": "age_days",
    "median_bet_amount": "bet_amount",
    "median_deposit_nb": "deposit_nb",
}
# Source column for each feature, in addition to the customer key and ordering columns.
FEATURE_SOURCES = {
    **MEDIAN_SOURCES,
    **{category: category for category in CATEGORICAL_FEATURES},
    **{f"{measure}_var": measure for measure in VARIANCE_MEASURES},
    "last_bet_nb": "bet_nb",
    "total_deposit_nb": "deposit_nb",
    "mean_deposit_nb": "deposit_nb",
    "tenure_days": "registration_date",
}
MODEL_INPUTS = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "last_date")


class _CachedSummary(NamedTuple):
    """A materialised summary with the history, as-of date and features it was computed for."""

    history: DataFrame
    as_of: date
    features: set[str]
    rows: DataFrame


_summary_cache: ContextVar[list[_CachedSummary]] = ContextVar(
    "the summaries of the innermost block that shares them"
)


def summarise_customers(
    history: DataFrame, as_of: date, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute the requested features per customer, without imputation. Age and tenure are measured at ``as_of``.

    ``history`` must contain only valid activity rows. Only the columns that the features need are read.
    """
    summarise = _summarise if _summary_cache.get(None) is None else _summarise_cached
    derived = {
        "age": bround(col("median_age_days") / DAYS_PER_YEAR).cast("int").alias("age"),
        "mean_gap_last3": mean_recent_gap(col("recent_dates")).alias("mean_gap_last3"),
    }
    return summarise(history, as_of, features).select(
        "customer_key", *(derived.get(name, name) for name in features)
    )


@contextmanager
def cache_summaries() -> Iterator[None]:
    """Cache customer summaries within the block, reusing them across calls and as-of dates."""
    token = _summary_cache.set([])
    try:
        yield
    finally:
        _summary_cache.reset(token)


def customer_levels(history: DataFrame) -> DataFrame:
    """Return each customer's level per categorical feature, taken as the maximum string by code point."""
    return history.groupBy("customer_key").agg(
        *(F.max(category).alias(category) for category in CATEGORICAL_FEATURES)
    )


def _summarise_cached(
    history: DataFrame, as_of: date, features: Sequence[str]
) -> DataFrame:
    """Get or build a cached summary and shift age and tenure, the only date-dependent features, to ``as_of``."""
    cache = _summary_cache.get()
    requested = set(features)
    summary = next(
        (
            item
            for item in cache
            if requested <= item.features and history.sameSemantics(item.history)
        ),
        None,
    )
    if summary is None:
        cache.append(
            summary := _CachedSummary(
                history,
                as_of,
                requested,
                materialise(_summarise(history, as_of, features)),
            )
        )
    date_dependent = {"median_age_days", "tenure_days"}.intersection(
        summary.rows.columns
    )
    return summary.rows.withColumns(
        {name: col(name) + (as_of - summary.as_of).days for name in date_dependent}
    )


def _summarise(history: DataFrame, as_of: date, features: Sequence[str]) -> DataFrame:
    prepared = history.withColumns(
        {
            "age_days": days_since_year_start(col("date_of_birth"), as_of),
            "bet_amount": finite_or_null(col("bet_amount")),
            "net_revenue": finite_or_null(col("net_revenue")),
        }
    )
    excluded = FEATURE_SOURCES.keys() - set(features)
    aggregates = [
        column.alias(name)
        for name, column in _aggregates(as_of).items()
        if name not in excluded
    ]
    medians = {
        f"median_{source}": source
        for name, source in MEDIAN_SOURCES.items()
        if name in features
    }
    if not medians and "mean_gap_last3" not in features:
        return prepared.groupBy("customer_key").agg(*aggregates)

    split = split_skewed_customers(prepared)
    summary = _summarise_unskewed(split.ordinary, aggregates, medians)
    if split.heavy is not None:
        # Medians for skewed customers take several passes, so materialise their rows to avoid rescanning the history.
        source_columns = sorted(
            {FEATURE_SOURCES[name] for name in features if name in FEATURE_SOURCES}
        )
        skewed = materialise(
            split.heavy.select("customer_key", *HISTORY_ORDER, *source_columns)
        )
        summary = summary.unionByName(
            _summarise_skewed_customers(skewed, aggregates, medians)
        )
    return summary


def _aggregates(as_of: date) -> dict[str, Column]:
    n_rows = count("*")
    first_date = F.min("transaction_date")
    last_date = F.max("transaction_date")
    return {
        **{category: F.max(category) for category in CATEGORICAL_FEATURES},
        "transaction_count": n_rows,
        "last_date": last_date,
        "last_bet_nb": max_by("bet_nb", struct(*HISTORY_ORDER)),
        "total_deposit_nb": coalesce(F.sum("deposit_nb"), lit(0)),
        "mean_deposit_nb": avg("deposit_nb"),
        "tenure_days": datediff(lit(as_of), F.min("registration_date")),
        "n_gaps": n_rows - 1,
        "mean_gap_all": mean_gap(first_date, last_date, n_rows),
        **{f"{measure}_var": sample_variance(measure) for measure in VARIANCE_MEASURES},
    }


def _summarise_unskewed(
    history: DataFrame, aggregates: list[Column], medians: dict[str, str]
) -> DataFrame:
    # Each list holds at most HEAVY_ROWS values. All of them must be shuffled anyway, so repartition first:
    # partial aggregation would only increase the shuffle size.
    aggregated = (
        history.repartition("customer_key")
        .groupBy("customer_key")
        .agg(
            *aggregates,
            *(
                sort_array(collect_list(source)).alias(name)
                for name, source in medians.items()
            ),
            latest_dates_array(collect_list("transaction_date")).alias("recent_dates"),
        )
    )
    return aggregated.withColumns({name: sorted_median(name) for name in medians})


def _summarise_skewed_customers(
    history: DataFrame, aggregates: list[Column], medians: dict[str, str]
) -> DataFrame:
    summary = (
        history.groupBy("customer_key")
        .agg(*aggregates)
        .join(get_recent_dates(history), "customer_key", "left")
    )
    if not medians:
        return summary
    sources = array(*(col(source).cast("double") for source in medians.values()))
    values = history.select(
        "customer_key", "row_id", posexplode(sources).alias("measure", "value")
    )
    quantiles = compute_exact_quantiles(
        values, ["customer_key", "measure"], "value", parts=2
    )
    median_columns = [
        F.max(when(col("measure") == index, col("quantiles")[1])).alias(name)
        for index, name in enumerate(medians)
    ]
    return summary.join(
        quantiles.groupBy("customer_key").agg(*median_columns), "customer_key", "left"
    )
