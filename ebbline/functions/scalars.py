"""Column expressions for numbers, dates and small arrays."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    lit,
    make_date,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

MICROS_PER_DAY = 86_400_000_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def days_since_year_start(year: Column, as_of: date) -> Column:
    """Return the days from 1 January of ``year`` to ``as_of``, or null for a year outside 1 to 9999."""
    return when(
        year.between(1, 9999), datediff(lit(as_of), make_date(year, lit(1), lit(1)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def sorted_median(array: str) -> Column:
    """Return the interpolated median of each sorted array, or null if the array is empty."""
    return expr(
        f"get({array}, (size({array}) - 1) >> 1) / 2 + get({array}, size({array}) >> 1) / 2"
    )


def sample_variance(column: str) -> Column:
    """Compute the sample variance: exactly 0 for constant values, null for fewer than two values or on overflow."""
    return expr(f"""CASE
            WHEN count({column}) > 1 AND min({column}) = max({column}) THEN 0
            WHEN var_samp({column}) < double('infinity') THEN var_samp({column})
        END""")


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash that depends only on the key, seed and salt.

    The hash is a permutation of the 64-bit integers, so distinct ``bigint`` keys never collide. Different
    salts give independent values, so that sampling is uncorrelated with fold assignment, for example.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)
