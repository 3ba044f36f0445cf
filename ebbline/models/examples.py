"""Labelled feature vectors and the size-limited sample used to train classifiers."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, stddev_pop

from ebbline.errors import DataCheckError
from ebbline.functions.scalars import seeded_hash
from ebbline.models.settings import ModelSettings
from ebbline.operators.sampling import SEED, is_in_bottom_k, stratified_fold
from ebbline.rules import MAX_EXAMPLES
from ebbline.sources.scratch import cached, checkpoint

PARTITION_ROWS = 100_000
SMALL_TABLE_PARTITIONS = 8
SMALL_PARTITION_ROWS = 4_000

log = logging.getLogger(__name__)


class Candidate(NamedTuple):
    """The specification of one fit: model settings, feature indices and the held-out fold."""

    settings: ModelSettings
    features: tuple[int, ...]
    held_out: int | None = None


@dataclass(frozen=True)
class CompressedFeatures:
    """Batches in ``to_feature_major`` layout, compressed per feature so that rare categories use almost no memory."""

    batches: Sequence[Sequence[bytes]]
    sizes: Sequence[int]
    order: np.ndarray

    def __getitem__(self, feature: int) -> np.ndarray:
        """Decompress one feature's values from all batches and arrange them by ``order``."""
        sized_batches = zip(self.batches, self.sizes, strict=True)
        chunks = [
            np.frombuffer(pa.decompress(batch[feature], 4 * size, "zstd"), "f4")
            for batch, size in sized_batches
        ]
        return np.concatenate(chunks).take(self.order)


@dataclass
class Examples:
    """Rows of ``customer_key``, ``has_churned``, ``fold`` and ``features``, with their counts per fold and label.

    Models are fitted on ``rows``, the size-limited sample. Losses are evaluated on ``everyone``, the full dataset.
    """

    rows: DataFrame
    counts: Counter[tuple[int, bool]]
    everyone: DataFrame
    everyones_counts: Counter[tuple[int, bool]]
    feature_names: Sequence[str]
    folds: int
    resources: ExitStack
    _sharing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @property
    def size(self) -> int:
        return self.counts.total()

    @property
    def all_features(self) -> tuple[int, ...]:
        return tuple(range(len(self.feature_names)))

    @property
    def shared(self) -> Broadcast:
        """A broadcast of the sample's keys, labels, folds and ``CompressedFeatures``, in key order, for tree training.

        Concurrent fits wait for the first one to create the broadcast, then reuse it.
        """
        with self._sharing:
            return self._shared

    @cached_property
    def _shared(self) -> Broadcast:
        sample_df = self.rows.withColumn(
            "features", col("features").cast("array<float>")
        )
        dtypes = dict(sample_df.dtypes) | {"features": "binary"}
        packed_df = sample_df.mapInArrow(
            _pack_batches,
            ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items()),
        )
        *columns, compressed = packed_df.toArrow().columns
        keys, labels, folds = (
            column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for column in columns
        )
        order = keys.argsort(kind="stable")
        batch_sizes = columns[0].combine_chunks().value_lengths().to_pylist()
        arrays = (
            keys[order],
            labels[order],
            folds[order],
            CompressedFeatures(compressed.to_pylist(), batch_sizes, order),
        )
        broadcast = self.rows.sparkSession.sparkContext.broadcast(arrays)
        self.resources.callback(broadcast.destroy)
        return broadcast

    @cached_property
    def deviations(self) -> dict[int, float]:
        """The population standard deviation of each feature, keyed by feature index."""
        exploded_df = self.rows.select(posexplode("features").alias("place", "value"))
        return dict(exploded_df.groupBy("place").agg(stddev_pop("value")).collect())

    def training_rows(self, candidate: Candidate) -> DataFrame:
        return (
            self.rows
            if candidate.held_out is None
            else self.rows.filter(col("fold") != candidate.held_out)
        )

    def label_counts(self, candidate: Candidate) -> Counter[bool]:
        """Count churners and non-churners in a candidate's training rows."""
        totals: Counter[bool] = Counter()
        for (fold, label), count in self.counts.items():
            if fold != candidate.held_out:
                totals[label] += count
        return totals


@contextmanager
def cache_examples(
    matrix: DataFrame,
    feature_names: Sequence[str],
    folds: int = 1,
    seed: int = SEED,
    max_examples: int = MAX_EXAMPLES,
) -> Iterator[Examples]:
    """Cache up to ``max_examples`` matrix rows, sampled by a seeded hash, while models are fitted.

    The sample and its partitioning depend only on the customers, so the same seed gives the same model on any
    cluster, even after executor loss. If ``folds`` is above one, every customer is assigned to a stratified fold.
    """
    fold = stratified_fold(matrix, folds, seed) if folds > 1 else lit(0)
    sample_df = full_df = matrix.select(
        "customer_key", "has_churned", fold.alias("fold"), "features"
    )
    counts = full_counts = _count_by_fold_and_label(full_df)
    if is_sampled := full_counts.total() > max_examples:
        log.info(
            "Classifiers are fitted on %d of %d customers",
            max_examples,
            full_counts.total(),
        )
        sample_hash = seeded_hash("customer_key", seed, "examples")
        sample_df = full_df.filter(
            is_in_bottom_k(matrix, sample_hash, max_examples, full_counts.total())
        )
        counts = _count_by_fold_and_label(sample_df)
    if len({fold for fold, _ in counts}) < folds:
        raise DataCheckError(f"{counts.total()} customers are too few to train on")
    partitioned_df = sample_df.repartition(
        _choose_num_partitions(counts.total()), "customer_key"
    ).sortWithinPartitions("customer_key")
    # Fits run many short tasks. Checkpoint so that each task does not carry the whole preprocessing lineage.
    with cached(checkpoint(partitioned_df)) as cached_df, ExitStack() as resources:
        yield Examples(
            cached_df,
            counts,
            full_df if is_sampled else cached_df,
            full_counts,
            feature_names,
            folds,
            resources,
        )


def to_feature_major(vectors: pa.ListArray) -> np.ndarray:
    """Convert feature vectors to a float32 array of shape ``(n_features, n_rows)``.

    The low-order bits of a variance depend on row order. Single precision keeps them from changing a split threshold.
    """
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T, "f4"
    )


def to_mllib_vector(values: Column, n_features: int) -> Column:
    """Convert an array to an MLlib ``vector`` column. The size metadata saves MLlib a job to infer it."""
    return array_to_vector(values).alias(
        "vector", metadata={"ml_attr": {"num_attrs": n_features}}
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each non-empty batch into a single row of lists, with one compressed buffer per feature."""
    for batch in filter(len, batches):
        *columns, features = batch.columns
        compressed = pa.array(
            [
                pa.compress(values.tobytes(), "zstd", asbytes=True)
                for values in to_feature_major(features)
            ]
        )
        list_arrays = [
            pa.ListArray.from_arrays([0, len(column)], column)
            for column in (*columns, compressed)
        ]
        yield pa.record_batch(list_arrays, batch.column_names)


def _count_by_fold_and_label(df: DataFrame) -> Counter[tuple[int, bool]]:
    return Counter(
        {
            (fold, label): n
            for fold, label, n in df.groupBy("fold", "has_churned").count().collect()
        }
    )


def _choose_num_partitions(n_rows: int) -> int:
    """Use few partitions for small tables, as fits run many short jobs, and cap the partition size for large ones."""
    min_partitions = min(max(n_rows // SMALL_PARTITION_ROWS, 2), SMALL_TABLE_PARTITIONS)
    return max(min_partitions, math.ceil(n_rows / PARTITION_ROWS))
