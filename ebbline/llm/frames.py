"""Small DataFrame and column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
)

from ebbline.sources.scratch import materialise

BROADCAST_BYTES = 8 * 2**20
TARGET_FILE_BYTES = 128 * 2**20


def temp_column_name() -> str:
    """A name for a working column that no column of the caller has."""
    return f"_{uuid4().hex}"


def text_or_empty(column: str | Column) -> Column:
    return coalesce(column, lit(""))


def sanitize_utf8(column: str | Column) -> Column:
    """Text that Python can decode: null is empty, and bytes that are not UTF-8 become replacement characters."""
    return make_valid_utf8(text_or_empty(column))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names."""
    name = temp_column_name()
    rows = rows.withColumn(name, fields)
    return (
        rows.drop(*rows.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
    )


def stored_bytes(stored: DataFrame) -> int:
    """The size of the files behind a written table. No job is run."""
    scans = stored._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(n).stats().sizeInBytes()) for n in range(scans.size()))


def is_broadcastable(stored: DataFrame) -> bool:
    """Whether a written table may be broadcast. Its keys must be distinct, or its files would hide their number."""
    return stored_bytes(stored) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it ``is_small``.

    A larger one is joined by shuffle. As it is read from files, adaptive execution can split the partitions of
    crowded keys in that join, which it cannot do directly behind an aggregation.
    """
    return broadcast(stored) if is_broadcastable(stored) else stored


def materialise_compacted(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Materialise a summary of the written table ``source``, in one file per core or per ``FILE_BYTES`` of that.

    Shuffle partitions are sized for what enters them. Where little is left, each would write a tiny file.
    """
    files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        stored_bytes(source) // TARGET_FILE_BYTES,
    )
    return materialise(rows.repartition(files))
