"""Vectorised operations on tree nodes, used inside the tree training and scoring tasks.

A node id stores the tree index in its upper 32 bits and the node's position in the lower 32: the root is at 1,
and position n has children 2n and 2n + 1. ``values`` is feature-major, with shape (n_features, n_rows).

Every random choice is a hash of a node or of a customer and a tree, and all counts are integers, so a
tree does not depend on row order or on which task trains it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count
from typing import NamedTuple

import numpy as np

from ebbline.models.settings import Forest, TreeSettings

NODE_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i4"),
        ("cut", "f4"),
        ("customers", "i8"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
NODE_IDS_PER_TREE = 2**32
# Sentinel ``feature`` value for leaf nodes.
LEAF = -1

# A row's statistics are bit-packed into one integer so they can be summed in a single pass. Forests pack a customer
# count of 1, the bootstrap weight and the weighted churn label. Boosting packs a count of 1 and the residual.
STATS_FIELD_BITS = 21
STATS_FIELD_MASK = 2**STATS_FIELD_BITS - 1
MAX_ROWS = 2_000_000
RESIDUAL_STEP = 2.0**-20

# Evenly spaced quantiles of Poisson(1), which models how many times a row appears in a bootstrap sample.
BOOTSTRAP_WEIGHTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])).searchsorted(
    np.arange(0.5, 4096) / 4096
)
BOOTSTRAP_BITS, DRAW_BITS = 12, 53
MIN_GAIN = 1e-9
# Node values are quantised to multiples of this step, so their sum across trees is exact in any order.
VALUE_STEP = 2.0**-36
# Small batches traverse several trees at once, up to this many (tree, row) paths.
PATHS_PER_CHUNK = 8_000
STEPS_PER_PASS = 3
# A split is evaluated densely (over all rows) if this fraction of rows reaches it, or if its tree has at most
# this many nodes.
BUSY_SHARE, SMALL_TREE_NODES = 0.08, 127
# Maximum dense splits per tree, so that an index into the resulting frontier nodes fits in one byte.
LINE_SPLITS = 255


class TreeConfig(NamedTuple):
    """A model's tree settings and its number of features (``width``)."""

    settings: TreeSettings
    width: int

    @property
    def tried(self) -> int:
        """The number of candidate features per node."""
        fraction = self.settings.feature_share
        return max(
            int(self.width**0.5 if fraction is None else fraction * self.width), 1
        )

    def features(
        self, ids: np.ndarray, is_deprioritised: np.ndarray | bool = False
    ) -> np.ndarray:
        """Sample candidate features for each node. Deprioritised features are selected last."""
        return np.argsort(
            self.uniform("features", ids, np.arange(self.width)) + is_deprioritised
        )[:, : self.tried]

    def streams(self, purpose: str, ids: np.ndarray) -> np.ndarray:
        """Derive a seed for each id, for use with ``random_integers``."""
        salt = blake2b(
            f"{purpose}:{self.settings.seed}".encode(), digest_size=8
        ).digest()
        return _splitmix64_finalise(ids.astype("u8") ^ np.frombuffer(salt, "u8"))

    def uniform(
        self, purpose: str, ids: np.ndarray, counters: np.ndarray
    ) -> np.ndarray:
        """Return a uniform random value in [0, 1) for each id and counter."""
        return (
            random_integers(self.streams(purpose, ids)[:, None], counters)
            / 2**DRAW_BITS
        )


class DecisionPaths:
    """Vectorised traversal of one or more trees. Nodes must be sorted by id."""

    def __init__(self, nodes: np.ndarray):
        ids = nodes["node"]
        self._is_split = nodes["feature"] != LEAF
        self.roots = np.flatnonzero(ids % NODE_IDS_PER_TREE == 1)
        self.value = nodes["value"].copy()
        self._sizes = np.diff(self.roots, append=len(ids))
        # Leaves point to themselves, so rows can take several steps before finished paths are filtered out.
        self._feature = np.where(self._is_split, nodes["feature"], 0).astype("i8")
        self._cut = np.where(self._is_split, nodes["cut"], np.inf)
        self._left = np.where(
            self._is_split,
            ids.searchsorted(ids + ids % NODE_IDS_PER_TREE),
            np.arange(len(ids)),
        )

    def descend(
        self, values: np.ndarray, contributions: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the leaf index each row reaches, as an (n_trees, n_rows) array per batch of trees.

        If ``contributions`` is given, each step's change in node value is added to it at [feature, row].
        """
        n_rows = values.shape[1]
        feature_offsets = self._feature * n_rows
        trees_per_batch = max(PATHS_PER_CHUNK // n_rows, 1)
        for start in range(0, len(self.roots), trees_per_batch):
            roots = self.roots[start : start + trees_per_batch]
            use_dense_splits = trees_per_batch == 1 and contributions is None
            node_indices = (
                self._pass_top(values, start)
                if use_dense_splits
                else roots.repeat(n_rows)
            )
            active = np.flatnonzero(self._is_split.take(node_indices))
            current = node_indices.take(active)
            while len(active):
                rows = active % n_rows if len(roots) > 1 else active
                for _ in range(STEPS_PER_PASS):
                    goes_right = values.take(
                        feature_offsets.take(current) + rows
                    ) > self._cut.take(current)
                    parent = current
                    current = self._left.take(current) + goes_right
                    if contributions is not None:
                        np.add.at(
                            contributions,
                            (self._feature[parent], rows),
                            self.value[current] - self.value[parent],
                        )
                node_indices[active] = current
                still_active = np.flatnonzero(self._is_split.take(current))
                active = active.take(still_active)
                current = current.take(still_active)
            yield node_indices.reshape(len(roots), n_rows)

    def _pass_top(self, values: np.ndarray, tree_index: int) -> np.ndarray:
        """Return each row's node index after the tree's most visited splits, evaluated densely to avoid lookups.

        Random thresholds on skewed features split off few rows at a time, so such splits can occur at any depth.
        """
        frontier = []
        split_counter = count()
        n_rows = values.shape[1]
        min_rows = (
            BUSY_SHARE * n_rows if self._sizes[tree_index] > SMALL_TREE_NODES else 1
        )
        frontier_indices = np.zeros(n_rows, "u1")

        def partition_rows(node: int, row_mask: np.ndarray, n_node_rows: int) -> None:
            if (
                n_node_rows < min_rows
                or not self._is_split[node]
                or next(split_counter) >= LINE_SPLITS
            ):
                frontier.append(node)
                return
            right_mask = values[self._feature[node]] > values.dtype.type(
                self._cut[node]
            )
            right_mask &= row_mask
            row_mask ^= right_mask
            n_right = np.count_nonzero(right_mask)
            start = len(frontier)
            partition_rows(self._left[node], row_mask, n_node_rows - n_right)
            np.add(
                frontier_indices,
                right_mask.view("u1") * (len(frontier) - start),
                out=frontier_indices,
            )
            partition_rows(self._left[node] + 1, right_mask, n_right)

        partition_rows(self.roots[tree_index], np.ones(n_rows, bool), n_rows)
        return np.array(frontier).take(frontier_indices)


def random_integers(
    seeds: np.ndarray, counters: np.ndarray, bits: int = DRAW_BITS
) -> np.ndarray:
    """Generate deterministic random integers of the given bit width from seeds and counters."""
    return (_splitmix64_finalise(seeds + counters.astype("u8")) >> 64 - bits).view("i8")


def quantise_values(values: np.ndarray) -> np.ndarray:
    return np.rint(values / VALUE_STEP) * VALUE_STEP


def bin_features(values: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-frequency bin indices and, per feature, the upper edges of all bins except the last.

    Empty bins are dropped, so a binary feature has two bins regardless of how many were requested.
    """
    binned = np.zeros(values.shape, np.min_scalar_type(bins - 1))
    thresholds = np.zeros((len(values), bins - 1), "f4")
    for feature, feature_values in enumerate(values):
        sorted_values = np.sort(feature_values)
        edges = _quantiles(sorted_values, np.arange(bins - 1) / (bins - 1)).astype("f4")
        cumulative_counts, first_indices = np.unique(
            sorted_values.searchsorted(edges, "right"), return_index=True
        )
        for bin_index, edge in enumerate(
            edges[first_indices[cumulative_counts < len(feature_values)]]
        ):
            thresholds[feature, bin_index] = edge
            binned[feature] += (feature_values > edge).view("u1")
    return binned, thresholds


def pack_residual_stats(residuals: np.ndarray) -> np.ndarray:
    return 1 + (np.rint(residuals / RESIDUAL_STEP).astype("i8") << STATS_FIELD_BITS)


def pack_label_stats(
    config: TreeConfig,
    trees: np.ndarray,
    customer_keys: np.ndarray,
    has_churned: np.ndarray,
) -> np.ndarray:
    """Return packed statistics per tree and row, with 0 for out-of-bag rows."""
    unit_stats = (1 << STATS_FIELD_BITS) + (
        has_churned.astype("i8") << 2 * STATS_FIELD_BITS
    )
    if not config.settings.bootstrap:
        return np.tile(1 + unit_stats, (len(trees), 1))
    weights = BOOTSTRAP_WEIGHTS.take(
        random_integers(
            config.streams("bootstrap", customer_keys), trees[:, None], BOOTSTRAP_BITS
        )
    )
    return weights * unit_stats + (weights > 0)


def unpack_stats(
    settings: TreeSettings, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack aggregated statistics into customer count, total weight and target sum."""
    counts = stats & STATS_FIELD_MASK
    if isinstance(settings, Forest):
        return (
            counts,
            stats >> STATS_FIELD_BITS & STATS_FIELD_MASK,
            stats >> 2 * STATS_FIELD_BITS,
        )
    return counts, counts, stats >> STATS_FIELD_BITS


def make_leaf_nodes(
    settings: TreeSettings, ids: np.ndarray, stats: np.ndarray
) -> np.ndarray:
    """Build leaf nodes from their aggregated statistics."""
    nodes, (counts, weight, target) = np.zeros(ids.shape, NODE_DTYPE), unpack_stats(
        settings, stats
    )
    nodes["node"], nodes["feature"], nodes["customers"], nodes["value"] = (
        ids,
        LEAF,
        counts,
        quantise_values(target / weight),
    )
    return nodes


def find_best_splits(
    settings: TreeSettings,
    node_stats: np.ndarray,
    node_indices: np.ndarray,
    left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best candidate split's index and gain for each node worth splitting. Ties go to the first."""
    right = node_stats.take(node_indices) - left
    valid = np.flatnonzero(
        np.minimum(left & STATS_FIELD_MASK, right & STATS_FIELD_MASK)
        >= settings.min_leaf
    )
    impurity = _impurity(settings, left.take(valid)) + _impurity(
        settings, right.take(valid)
    )
    node_indices = node_indices.take(valid)
    min_impurity = np.full(len(node_stats), np.inf)
    np.minimum.at(min_impurity, node_indices, impurity)
    gains = _impurity(settings, node_stats) - min_impurity
    best = np.flatnonzero(impurity == min_impurity.take(node_indices))
    splittable = np.flatnonzero(gains > MIN_GAIN)
    return valid[best[node_indices[best].searchsorted(splittable)]], gains[splittable]


def _impurity(settings: TreeSettings, stats: np.ndarray) -> np.ndarray:
    """Compute weighted impurity, which is additive across child nodes. Squared error omits a constant term."""
    weight, target = (stat.astype("f8") for stat in unpack_stats(settings, stats)[1:])
    if not isinstance(settings, Forest):
        return -((target * RESIDUAL_STEP) ** 2) / np.maximum(weight, 1)
    if settings.impurity == "gini":
        return 2 * target * (weight - target) / np.maximum(weight, 1)
    total_term, churned_term, retained_term = (
        n * np.log2(np.maximum(n, 1)) for n in (weight, target, weight - target)
    )
    return total_term - churned_term - retained_term


def _quantiles(sorted_values: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Compute quantiles of sorted values, interpolating from the nearer neighbour. ``np.quantile`` would re-sort."""
    fractions, ranks = np.modf((len(sorted_values) - 1) * probabilities)
    low, high = (
        sorted_values.take(ranks.astype("i8") + offset, mode="clip")
        for offset in (0, 1)
    )
    return np.where(
        fractions < 0.5,
        low + (high - low) * fractions,
        high - (high - low) * (1 - fractions),
    )


def _splitmix64_finalise(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014) in place."""
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits
