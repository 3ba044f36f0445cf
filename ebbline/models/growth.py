"""Growing trees a level at a time, inside a task.

``values`` has one line per feature and one column per row. All ways of counting here add up the same integers, so
the way that a node takes changes the time, never the tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ebbline.models import nodes
from ebbline.models.nodes import LEAF, NODE_DTYPE, NODE_IDS_PER_TREE, TreeConfig
from ebbline.models.settings import Forest, TreeSettings

# A node is counted by bundles if its rows times the features it tries exceed this.
CROWDED_VALUES = 4_000
# The most combinations of values in a bundle of binned features, and in one of two-valued features.
BIN_CODES, FLAG_CODES = 1_200, 64
# Values are worked on about this many at a time: enough to spread the cost of a call, few enough to stay in cache.
CHUNK_VALUES, COUNTED_ROWS = 200_000, 16_000


class TreeLevel(NamedTuple):
    """Open nodes of any trees, and their rows with their tallies, grouped by node, ``sizes`` of them each."""

    ids: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    tallies: np.ndarray

    @classmethod
    def joined(cls, levels: Iterable[TreeLevel]) -> TreeLevel:
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.tallies, self.starts)

    def pieces(self, n_rows: int) -> Iterator[TreeLevel]:
        """Runs of whole nodes, with about so many rows each."""
        edges = np.append(0, self.sizes.cumsum())
        firsts = edges.searchsorted(np.arange(0, edges[-1], n_rows))
        for first, last in pairwise(sorted({*firsts.tolist(), len(self.ids)})):
            inside = slice(edges[first], edges[last])
            yield TreeLevel(
                self.ids[first:last],
                self.sizes[first:last],
                self.rows[inside],
                self.tallies[inside],
            )


class FeatureBundles:
    """Neighbouring features of few values, such as a category's 0/1 columns, counted in one pass by a joint code.

    ``bins`` tells how many bins each feature has. Its most usual one is not added up: it holds what the others leave.
    """

    def __init__(self, values: np.ndarray, bins: np.ndarray, most_codes: int):
        lines, cells, members, self.size = [], [], [], 0
        self.firsts = bins.cumsum() - bins
        usual = np.zeros(len(bins), "i8")
        for features, codes in _bundle_features(
            values, bins.max(initial=1), most_codes
        ):
            witnesses = np.empty(codes.max() + 1, "i8")
            witnesses[codes] = np.arange(len(codes))
            lines.append(codes + self.size)
            for feature in features:
                own = self.firsts[feature] + values[feature, witnesses].astype("i8")
                usual[feature] = np.bincount(own).argmax()
                others = np.flatnonzero(own != usual[feature])
                cells.append(own[others])
                members.append(self.size + others)
            self.size += len(witnesses)
        self._lines = np.array(lines, np.min_scalar_type(self.size))
        cells, members = (
            np.concatenate([np.empty(0, "i8"), *parts]) for parts in (cells, members)
        )
        self._members = members[cells.argsort()]
        self._ends = np.bincount(cells, minlength=bins.sum()).cumsum()
        self._edges = np.append(0, self._ends[bins.cumsum() - 1])
        self._bases = 2 * np.arange(len(bins)).repeat(bins) + (
            np.arange(bins.sum()) >= usual.repeat(bins)
        )

    def count(self, level: TreeLevel) -> np.ndarray:
        """The summed tallies by node and code."""
        counts = np.zeros(len(level.ids) * self.size, "i8")
        first_cells = (np.arange(len(level.ids)) * self.size).repeat(level.sizes)
        for first in range(0, len(level.rows), COUNTED_ROWS):
            rows, tallies, cells = (
                part[first:][:COUNTED_ROWS]
                for part in (level.rows, level.tallies, first_cells)
            )
            for line in self._lines:
                codes = line.take(rows).astype("i8")
                _accumulate_histogram(
                    counts,
                    np.add(codes, cells, out=codes) if len(level.ids) > 1 else codes,
                    tallies,
                )
        return counts.reshape(len(level.ids), self.size)

    def up_to_bin(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The same sums by node, for each bin of each feature together with the feature's lower bins."""
        running = np.zeros((len(counts), len(self._members) + 1), "i8")
        # The running sums may wrap around, but their differences are exact.
        counts.take(self._members, axis=1).cumsum(axis=1, out=running[:, 1:])
        edges = running.take(self._edges, axis=1)
        bases = np.stack(
            [edges[:, :-1], edges[:, 1:] - totals[:, None]], axis=2
        ).reshape(len(counts), -1)
        return running.take(self._ends, axis=1) - bases.take(self._bases, axis=1)


class Split:
    """A level's nodes, each with its best option or as a leaf, and a line each of left and of right ``children``.

    The options come node by node, as their ``owners`` and the tallies on their ``left``; the first of equals wins.
    ``describe`` gives the features and cuts of options by their places.
    """

    def __init__(
        self,
        settings: TreeSettings,
        values: np.ndarray,
        level: TreeLevel,
        owners: np.ndarray,
        left: np.ndarray,
        describe: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ):
        ids, totals = level.ids, level.totals
        best, gains = nodes.find_best_splits(settings, totals, owners, left)
        self._level, self.parent_places = level, (splits := owners[best])
        parents = nodes.make_leaf_nodes(settings, ids, totals)
        parents["feature"][splits], parents["cut"][splits] = describe(best)
        parents["gain"][splits] = gains

        sides = np.stack([left[best], totals[splits] - left[best]])
        self.children = nodes.make_leaf_nodes(
            settings, (ids + ids % NODE_IDS_PER_TREE)[splits] + [[0], [1]], sides
        )
        customers, weight, target = nodes.unpack_stats(settings, sides)
        is_mixed = (
            (target > 0) & (target < weight) if isinstance(settings, Forest) else True
        )
        has_room = (customers >= 2 * settings.min_leaf) & (
            self.children["node"] % NODE_IDS_PER_TREE < 2**settings.max_depth
        )
        self.is_open = is_mixed & has_room
        self.finished = [parents, self.children[~self.is_open]]
        self._values, self._parents = values, parents

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Where the rows of the wanted children stand in the level, child by child."""
        if not wanted.any():
            return np.empty(0, "i8")
        sides = np.zeros((2, len(self._parents)), bool)
        sides[:, self.parent_places] = wanted
        left, right = sides.repeat(self._level.sizes, axis=1)
        return np.append(
            np.flatnonzero(left & ~self._goes_right),
            np.flatnonzero(right & self._goes_right),
        )

    def below(self, wanted: np.ndarray, places: np.ndarray | None = None) -> TreeLevel:
        """The wanted children with their rows. A caller who already has their ``places`` passes them."""
        level = self._level
        places = self.places(wanted) if places is None else places
        ids = self.children["node"][wanted]
        sizes = self.children["customers"][wanted]
        return TreeLevel(
            ids, sizes, level.rows.take(places), level.tallies.take(places)
        )

    @cached_property
    def _goes_right(self) -> np.ndarray:
        values, (_, sizes, rows, _) = self._values, self._level
        compared = values.take(
            (self._parents["feature"].astype("i8") * values.shape[1]).repeat(sizes)
            + rows
        )
        return compared > self._parents["cut"].astype(values.dtype).repeat(sizes)


class HistogramSplitter:
    """Training rows as bin numbers, for trees that take the best cut of each feature they try."""

    def __init__(self, values: np.ndarray, bins: int):
        self.values, self._cuts = nodes.bin_features(values, bins)
        self._bins = self.values.max(axis=1).astype("i8") + 1

    def grow(self, recipe: TreeConfig, level: TreeLevel) -> np.ndarray:
        """The trees below some roots, in the order of their nodes' ids."""
        grown = []
        if level.sizes.max(initial=0) * recipe.tried > CROWDED_VALUES:
            grown, level = self._grow_crowded(recipe, level)
        while len(level.ids):
            below = []
            for piece in level.pieces(math.ceil(CHUNK_VALUES / recipe.tried)):
                split = self._split_by_rows(recipe, piece)
                grown += split.finished
                below.append(split.below(split.is_open))
            level = TreeLevel.joined(below)
        return _concat_sorted_nodes(grown)

    def with_real_cuts(self, grown: np.ndarray) -> np.ndarray:
        """Replace the nodes' bin numbers by the upper ends of those bins."""
        splits = grown["feature"] != LEAF
        grown["cut"][splits] = self._cuts[
            grown["feature"][splits], grown["cut"][splits].astype(int)
        ]
        return grown

    @cached_property
    def _bundles(self) -> FeatureBundles:
        return FeatureBundles(self.values, self._bins, BIN_CODES)

    @cached_property
    def _by_row(self) -> np.ndarray:
        return np.ascontiguousarray(self.values.T)

    def _grow_crowded(
        self, recipe: TreeConfig, level: TreeLevel
    ) -> tuple[list[np.ndarray], TreeLevel]:
        """Split until only small nodes are open. The smaller of two siblings is counted; the other has the rest."""
        grown = []
        small = []
        counts = self._bundles.count(level)
        while len(level.ids):
            split = self._split_by_counts(recipe, level, counts)
            sizes = split.children["customers"]
            is_crowded = split.is_open & (sizes * recipe.tried > CROWDED_VALUES)
            is_smaller = sizes.argmin(axis=0) == [[0], [1]]
            goes_on = is_crowded.any(axis=0)
            smaller = self._bundles.count(split.below(is_smaller & goes_on))
            counted_at = np.zeros(len(goes_on), "i8")
            counted_at[np.nonzero(is_smaller & goes_on)[1]] = np.arange(len(smaller))
            pairs = np.nonzero(is_crowded)[1]
            is_larger = ~is_smaller[is_crowded]
            parents = counts[split.parent_places[pairs[is_larger]]]
            counts = smaller[counted_at[pairs]]
            counts[is_larger] = parents - counts[is_larger]
            grown += split.finished
            small.append(split.below(split.is_open & ~is_crowded))
            level = split.below(is_crowded)
        return grown, TreeLevel.joined(small)

    def _split_by_counts(
        self, recipe: TreeConfig, level: TreeLevel, counts: np.ndarray
    ) -> Split:
        """Only bins that hold a row are options: a cut after an empty one divides like the cut before it."""
        features = recipe.features(level.ids)
        bins, starts = self._cells(features)
        sums = self._bundles.up_to_bin(counts, level.totals)
        firsts = (
            self._bundles.firsts.take(features)
            + np.arange(0, sums.size, sums.shape[1])[:, None]
        )
        left = sums.take((firsts.ravel() - starts).repeat(bins) + np.arange(bins.sum()))
        filled = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
        return self._split(recipe, level, features, starts, filled, left.take(filled))

    def _split_by_rows(self, recipe: TreeConfig, level: TreeLevel) -> Split:
        """The same options, counted from the rows themselves."""
        features = recipe.features(level.ids)
        bins, starts = self._cells(features)
        counts = np.zeros(bins.sum(), "i8")
        places = features.repeat(level.sizes, axis=0)
        places += level.rows[:, None] * len(self.values)
        cells = starts.reshape(features.shape).repeat(level.sizes, axis=0)
        cells += self._by_row.take(places)
        _accumulate_histogram(
            counts, cells.ravel(), level.tallies.repeat(features.shape[1])
        )
        filled = np.flatnonzero(counts != 0)
        steps = counts.take(filled)
        # The bins of each tried feature add up to their node's total, so taking that off starts the next from zero.
        steps[filled.searchsorted(starts[1:])] -= level.totals.repeat(recipe.tried)[:-1]
        return self._split(recipe, level, features, starts, filled, steps.cumsum())

    def _cells(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bins each tried feature has, and where they start if all are laid end to end."""
        bins = self._bins.take(features).ravel()
        return bins, bins.cumsum() - bins

    def _split(
        self,
        recipe: TreeConfig,
        level: TreeLevel,
        tried: np.ndarray,
        starts: np.ndarray,
        filled: np.ndarray,
        left: np.ndarray,
    ) -> Split:
        options = np.diff(
            filled.searchsorted(starts[:: recipe.tried]), append=len(filled)
        )

        def describe(best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            places = starts.searchsorted(filled[best], "right") - 1
            return tried.take(places), filled[best] - starts[places]

        return Split(
            recipe.settings,
            self.values,
            level,
            np.arange(len(options)).repeat(options),
            left,
            describe,
        )


class RandomSplitter:
    """Training rows for trees that prefer the features that vary in a node, and draw a cut in each one's range."""

    def __init__(self, values: np.ndarray):
        low = values.min(axis=1, keepdims=True)
        high = values.max(axis=1, keepdims=True)
        is_flag = ((values == low) | (values == high)).all(axis=1)
        self.values = values
        self._flags = np.flatnonzero(is_flag)
        self._others = np.flatnonzero(~is_flag)
        self._off = low[is_flag, 0]
        self._on = high[is_flag, 0]
        self._lines = values[~is_flag]
        self._bundles = FeatureBundles(
            values[is_flag] > low[is_flag], np.full(len(self._flags), 2), FLAG_CODES
        )

    def grow(self, recipe: TreeConfig, level: TreeLevel) -> np.ndarray:
        """The trees below some roots, in the order of their nodes' ids."""
        grown = []
        lines = self._lines.take(level.rows, axis=1)
        while len(level.ids):
            split = self._split(recipe, level, lines)
            grown += split.finished
            places = split.places(split.is_open)
            level = split.below(split.is_open, places)
            lines = lines.take(places, axis=1, mode="clip")
        return _concat_sorted_nodes(grown)

    def with_real_cuts(self, grown: np.ndarray) -> np.ndarray:
        return grown

    def _split(self, recipe: TreeConfig, level: TreeLevel, lines: np.ndarray) -> Split:
        """Any cut divides a two-valued feature alike, so only the ``lines`` of the others are compared."""
        shares = recipe.uniform("cuts", level.ids, np.arange(recipe.width))
        starts = level.starts
        cuts, left, is_constant = (
            np.empty(shares.shape, kind) for kind in ("f4", "i8", bool)
        )
        off = self._bundles.up_to_bin(
            self._bundles.count(level), totals := level.totals
        )[:, ::2]
        cuts[:, self._flags] = _interpolate_thresholds(
            self._off, self._on, shares[:, self._flags]
        )
        left[:, self._flags], is_constant[:, self._flags] = off, (off == 0) | (
            off == totals[:, None]
        )
        together = math.ceil(CHUNK_VALUES / len(level.rows))
        for first in range(0, len(self._others), together):
            some, values = self._others[first:][:together], lines[first:][:together]
            low, high = (
                extreme.reduceat(values, starts, axis=1)
                for extreme in (np.minimum, np.maximum)
            )
            drawn = _interpolate_thresholds(low, high, shares.T[some])
            left_masks = -(values <= drawn.repeat(level.sizes, axis=1)).view("i1")
            sums = np.add.reduceat(left_masks & level.tallies, starts, axis=1)
            cuts[:, some], left[:, some], is_constant[:, some] = (
                drawn.T,
                sums.T,
                (low == high).T,
            )
        owners = np.arange(len(starts)).repeat(recipe.tried)
        features = recipe.features(level.ids, is_constant).ravel()

        def describe(best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return features[best], cuts[owners[best], features[best]]

        return Split(
            recipe.settings,
            self.values,
            level,
            owners,
            left.take(owners * recipe.width + features),
            describe,
        )


Splitter = HistogramSplitter | RandomSplitter


def _accumulate_histogram(
    counts: np.ndarray, cells: np.ndarray, tallies: np.ndarray
) -> None:
    """Arrays that stem from a pickle carry a copy of their type, which NumPy adds thirty times slower than its own."""
    np.add.at(counts, cells.view("i8"), tallies.view("i8"))


def _bundle_features(
    values: np.ndarray, bins: int, most_codes: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Runs of features, each with the numbers from 0 of its rows' combinations of values."""
    features = []
    codes = np.zeros(values.shape[1], "i8")
    for feature, line in enumerate(values):
        joint = _to_dense_codes(codes * bins + line)
        if features and joint.max() >= most_codes:
            yield features, codes
            features = []
            joint = _to_dense_codes(line.astype("i8"))
        features, codes = [*features, feature], joint
    if features:
        yield features, codes


def _to_dense_codes(codes: np.ndarray) -> np.ndarray:
    return (np.cumsum(np.bincount(codes) > 0) - 1).take(codes)


def _interpolate_thresholds(
    low: np.ndarray, high: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    cuts = (low + shares * (high - low)).astype("f4")
    return np.where(cuts < high, cuts, low)


def _concat_sorted_nodes(parts: list[np.ndarray]) -> np.ndarray:
    grown = np.concatenate([np.empty(0, NODE_DTYPE), *parts], dtype=NODE_DTYPE)
    return grown.take(np.argsort(grown["node"]))
