"""Task-level functions for training trees and scoring customers with them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from ebbline.models import nodes
from ebbline.models.boosting import fit_boosted_trees
from ebbline.models.examples import Candidate, to_feature_major
from ebbline.models.growth import HistogramSplitter, Splitter, TreeLevel, RandomSplitter
from ebbline.models.settings import Forest

NODE_SCHEMA = "model bigint, node bigint, feature int, cut float, customers bigint, value double, gain double"
# Node fields needed for scoring. They are sent compressed and unpacked about MAX_DECOMPRESSED_BYTES at a time.
PATH_NODE_DTYPE = np.dtype(
    [(name, nodes.NODE_DTYPE[name]) for name in ("node", "feature", "cut", "value")]
)
MAX_DECOMPRESSED_BYTES = 2_000_000
PACKED_TREE_SCHEMA = "model bigint, tree bigint, node_bytes bigint, parcel binary"
PACKED_TREE_COLUMNS = [column.split()[0] for column in PACKED_TREE_SCHEMA.split(",")]
SUM_SCHEMA = "model bigint, sums array<double>"
# Approximate rows per chunk: large enough to amortise call overhead, small enough to stay in the CPU cache.
CHUNK_ROWS, SCORED_ROWS = 16_000, 24_000

Batches = Iterator[pa.RecordBatch]
# A model index and a subset of its tree indices.
TreeGroup = tuple[int, Sequence[int]]
# A batch of rows and its feature matrix from ``to_feature_major``.
Chunk = tuple[pa.RecordBatch, np.ndarray]


def fit_tree_groups(
    training_data: Broadcast,
    candidates: Sequence[Candidate],
    groups_by_task: Sequence[Sequence[TreeGroup]],
    task_ids: Batches,
) -> Batches:
    """Fit this task's trees and yield their nodes. Split thresholds are also learned without the held-out fold."""

    @lru_cache(maxsize=3)
    def prepare_training_data(
        held_out: int | None, features: tuple[int, ...], bins: int | None
    ) -> tuple:
        keys, labels, folds, values = training_data.value
        train_idx = np.flatnonzero(folds != held_out)
        values = np.array([values[feature].take(train_idx) for feature in features])
        return (
            keys[train_idx],
            labels[train_idx],
            HistogramSplitter(values, bins) if bins else RandomSplitter(values),
        )

    for model, trees in (
        group
        for batch in task_ids
        for task in batch["id"].to_pylist()
        for group in groups_by_task[task]
    ):
        settings, features, held_out = candidates[model]
        keys, labels, splitter = prepare_training_data(
            held_out, features, settings.bins
        )
        fit = _grow_forest_trees if isinstance(settings, Forest) else fit_boosted_trees
        fitted = splitter.with_real_cuts(
            fit(
                nodes.TreeConfig(settings, len(features)),
                np.array(trees),
                keys,
                labels,
                splitter,
            )
        )
        yield pa.record_batch(
            {"model": np.full(len(fitted), model)}
            | {name: fitted[name] for name in nodes.NODE_DTYPE.names}
        )


@dataclass(frozen=True)
class Scorer:
    """Scores rows, emitting their pass-through (``carried``) columns, the ``model`` index and a ``sums`` array.

    A model with a held-out fold scores only that fold. ``sums`` holds the tree count, the sum of reached leaf
    values and the sum of root values, followed by each feature's contribution if ``explained`` is set.
    """

    candidates: Sequence[Candidate]
    carried: Sequence[str]
    explained: bool

    def by_broadcast(self, packed_trees: Broadcast, batches: Batches) -> Batches:
        """Score a stream of rows, holding all broadcast trees in memory."""
        models = {
            model: list(tree_batches)
            for model, tree_batches in _unpack_trees(packed_trees.value)
        }
        for block in _batch_by_length(batches, 4 * SCORED_ROWS):
            get_chunks = cache(partial(self._chunks, pa.Table.from_batches(block)))
            for model, tree_batches in models.items():
                yield from self._score(
                    get_chunks(self.candidates[model].held_out), model, tree_batches
                )

    def by_block(self, batches: Batches) -> Batches:
        """Score an in-memory block of rows against a stream of trees.

        The rows must arrive first, followed by the packed trees sorted by model and tree.
        """
        chunks = []

        def iter_packed_trees() -> Iterator[dict]:
            rows = []
            for batch in batches:
                n_rows = batch["parcel"].null_count
                rows += [batch.slice(0, n_rows)] * (n_rows > 0)
                if rows and (
                    n_rows < len(batch) or sum(map(len, rows)) + n_rows > SCORED_ROWS
                ):
                    chunks.extend(self._chunks(pa.Table.from_batches(rows), None))
                    rows = []
                for index in range(n_rows, len(batch)):
                    yield {
                        name: batch[name][index].as_py() for name in PACKED_TREE_COLUMNS
                    }

        for model, tree_batches in _unpack_trees(iter_packed_trees()):
            yield from self._score(chunks, model, tree_batches)

    def _chunks(self, rows: pa.Table, fold: int | None) -> list[Chunk]:
        rows = (
            rows if fold is None else rows.filter(rows["fold"].to_numpy() == fold)
        ).combine_chunks()
        chunks = filter(len, rows.to_batches(SCORED_ROWS))
        return [
            (chunk.select(self.carried), to_feature_major(chunk["features"]))
            for chunk in chunks
        ]

    def _score(
        self,
        chunks: Sequence[Chunk],
        model: int,
        tree_batches: Iterable[nodes.DecisionPaths],
    ) -> Batches:
        features = self.candidates[model].features
        matrices = [
            values if features == tuple(range(len(values))) else values[list(features)]
            for _, values in chunks
        ]
        totals = [
            np.zeros((3 + len(features) * self.explained, len(rows)))
            for rows, _ in chunks
        ]
        for trees in tree_batches:
            for values, sums in zip(matrices, totals, strict=True):
                sums[0] += len(trees.roots)
                sums[2] += trees.value[trees.roots].sum()
                for leaves in trees.descend(
                    values, sums[3:] if self.explained else None
                ):
                    sums[1] += trees.value.take(leaves).sum(axis=0)
        for (rows, _), sums in zip(chunks, totals, strict=True):
            sums_column = pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, len(sums)), sums.T.ravel()
            )
            yield rows.append_column(
                "model", pa.repeat(model, len(rows))
            ).append_column("sums", sums_column)


def pack_trees(batches: Batches) -> Batches:
    """Compress each contiguous run of a tree's nodes into one record. A tree may span several records, in any order."""
    for batch in filter(len, batches):
        node_array = to_node_array(batch)
        models = batch["model"].to_numpy()
        trees = node_array["node"] // nodes.NODE_IDS_PER_TREE
        starts = np.flatnonzero(
            np.diff(models, prepend=-1) | np.diff(trees, prepend=-1)
        )
        runs = np.split(node_array.view("u1").reshape(len(node_array), -1), starts[1:])
        payloads = [pa.compress(run.T.tobytes(), "zstd", asbytes=True) for run in runs]
        yield pa.record_batch(
            [models[starts], trees[starts], [run.size for run in runs], payloads],
            PACKED_TREE_COLUMNS,
        )


def to_node_array(rows: pa.Table) -> np.ndarray:
    """Convert stored model rows to a structured array containing whichever node fields are present."""
    fields = [
        (name, nodes.NODE_DTYPE[name])
        for name in nodes.NODE_DTYPE.names
        if name in rows.column_names
    ]
    node_array = np.empty(len(rows), fields)
    for name, _ in fields:
        node_array[name] = rows[name].to_numpy()
    return node_array


def _grow_forest_trees(
    config: nodes.TreeConfig,
    trees: np.ndarray,
    keys: np.ndarray,
    labels: np.ndarray,
    splitter: Splitter,
) -> np.ndarray:
    """Grow each forest tree on its own sample, skipping trees whose bootstrap sample is empty."""
    stats = nodes.pack_label_stats(config, trees, keys, labels)
    in_bag = np.flatnonzero(stats != 0)
    offsets = np.arange(len(trees) + 1) * len(keys)
    sizes = np.diff(in_bag.searchsorted(offsets))
    roots = trees[sizes > 0] * nodes.NODE_IDS_PER_TREE + 1
    rows = in_bag - offsets[:-1].repeat(sizes)
    return splitter.grow(
        config, TreeLevel(roots, sizes[sizes > 0], rows, stats.take(in_bag))
    )


def _unpack_trees(
    packed_trees: Iterable[dict],
) -> Iterator[tuple[int, Iterator[nodes.DecisionPaths]]]:
    """Yield each model index with batches of its decompressed trees. Input must be sorted by model and tree."""

    def decompress(row: dict) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(row["parcel"], row["node_bytes"], "zstd"), "u1"
        )
        return byte_planes.reshape(PATH_NODE_DTYPE.itemsize, -1).T.ravel()

    def build_paths(trees: list[np.ndarray]) -> nodes.DecisionPaths:
        node_array = np.concatenate(trees).view(PATH_NODE_DTYPE)
        return nodes.DecisionPaths(
            node_array.take(node_array["node"].argsort(kind="stable"))
        )

    for model, model_rows in groupby(packed_trees, itemgetter("model")):
        trees = (
            np.concatenate([decompress(row) for row in tree])
            for _, tree in groupby(model_rows, itemgetter("tree"))
        )
        yield model, map(build_paths, _batch_by_length(trees, MAX_DECOMPRESSED_BYTES))


def _batch_by_length(parts: Iterable[Sized], length: int) -> Iterator[list]:
    """Group consecutive parts into batches, yielding each once its total length reaches ``length``."""
    batch, batch_length = [], 0
    for part in parts:
        batch.append(part)
        if (batch_length := batch_length + len(part)) >= length:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch
