"""Join a large DataFrame with potentially skewed keys to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS = 64


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table of known size without shuffling all rows of a key to one task.

    A small lookup table is broadcast. A larger one is replicated once per salt bucket, and ``df`` is
    salted by a hash of all its columns, so it should include a column that distinguishes rows sharing a key.
    ``how`` must be a join type that drops unmatched lookup rows.
    """
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
