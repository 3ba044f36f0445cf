"""Bags of word shingles and their BagMinHash signatures (Ertl, "BagMinHash", 2018).

A shingle's weight is its occurrence count. Conceptually, each (shingle, weight level) pair seeds a Poisson process
of rate 1 whose points are assigned to random signature components. Each component keeps the earliest point across
all levels covered by the text's weights. Two texts then match in a component with probability
``sum(min(weights)) / sum(max(weights))``, their weighted Jaccard similarity.

Levels are not simulated individually. They are grouped into a hierarchy of ranges, (0, 1], (1, 2], (2, 4] and so on,
each with one process whose rate is the range's width. A point is assigned to a level by repeatedly bisecting its
range, using one random bit per step. A process stops once its points are too late to change the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbline.llm.text import WordIndex, to_list_array, indices_within_runs

SHINGLE_BITS = 48
MAX_TEXTS = 2 ** (64 - SHINGLE_BITS)

# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def _random_values(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's random stream."""
    return _mix_hash(seeds + (indices + 1).astype(np.uint64) * INCREMENT)


class ShingleBags(NamedTuple):
    """The distinct shingles of ``n_texts`` texts, sorted by source text index (``owners``)."""

    n_texts: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash each shingle of ``shingle_size`` lowercased words. A shorter or empty text yields a single shingle."""
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"a chunk holds at most {MAX_TEXTS} texts")
    words = WordIndex(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    hashes = np.pad(hashes, (0, shingle_size))

    shingle_counts = np.maximum(words.lengths - shingle_size + 1, 1)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = (np.cumsum(words.lengths) - words.lengths)[text_ids] + indices_within_runs(
        shingle_counts
    )
    word_counts = words.lengths[text_ids]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * INCREMENT + hashes[starts + offset] * (
            offset < word_counts
        )

    keys = (text_ids.astype(np.uint64) << SHINGLE_BITS) | (
        _mix_hash(shingles) >> (64 - SHINGLE_BITS)
    )
    keys, weights = np.unique(keys, return_counts=True)
    return ShingleBags(
        len(texts),
        (keys >> SHINGLE_BITS).astype(np.int64),
        _mix_hash(keys & (2**SHINGLE_BITS - 1)),
        weights,
    )


def occurrence_tokens(bags: ShingleBags) -> pa.ListArray:
    """Return one hash per shingle occurrence, which reduces bag intersection to set intersection."""
    tokens = _random_values(
        np.repeat(bags.shingles, bags.weights), indices_within_runs(bags.weights)
    )
    sizes = np.bincount(bags.owners, bags.weights, bags.n_texts).astype(np.int64)
    return to_list_array(tokens.view(np.int64), sizes)


def compute_minhash_signatures(bags: ShingleBags, n_components: int) -> np.ndarray:
    """Return the 32-bit id of the earliest point for each text and signature component."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    range_idx = indices_within_runs(n_ranges)
    lower_bounds = (1 << range_idx) >> 1
    widths = np.maximum(lower_bounds, 1)
    level_limits = bags.weights[shingle_idx] - lower_bounds
    text_ids, seeds, last_times = (
        bags.owners[shingle_idx],
        _random_values(bags.shingles[shingle_idx], range_idx),
        np.zeros(len(shingle_idx)),
    )

    # Each point packs its float32 time in the high bits and its id in the low bits, so the minimum is the earliest.
    sentinel = np.iinfo(np.uint64).max
    min_points = np.full((bags.n_texts, n_components), sentinel, np.uint64)
    n_draws = 0
    while len(text_ids):
        draw_indices = np.arange(n_draws, n_draws + max(1, n_draws // 3))
        n_draws += len(draw_indices)
        bits = _random_values(seeds, draw_indices[:, None])
        point_ids = bits >> 32
        times = (
            last_times
            - np.cumsum(np.log((point_ids.view(np.int64) + 0.5) * 2.0**-32), axis=0)
            / widths
        )
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        ) | point_ids
        last_points = points[-1].copy()

        partial_ranges = np.flatnonzero(level_limits < widths)
        levels = _mix_hash(bits[:, partial_ranges]).view(np.int64) & (
            widths[partial_ranges] - 1
        )
        points[:, partial_ranges] = np.where(
            levels < level_limits[partial_ranges], points[:, partial_ranges], sentinel
        )

        components = (((bits & 0xFFFFFFFF) * n_components) >> 32).view(np.int64)
        np.minimum.at(
            min_points.reshape(-1),
            (text_ids * n_components + components).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(last_points < min_points.max(axis=1)[text_ids])
        text_ids, seeds, widths, level_limits, last_times = (
            array[active]
            for array in (text_ids, seeds, widths, level_limits, times[-1])
        )
    return min_points & 0xFFFFFFFF


def compute_band_keys(
    bags: ShingleBags, n_bands: int, rows_per_band: int
) -> pa.ListArray:
    """Return each text's LSH keys, one per band of ``rows_per_band`` signature components."""
    components = compute_minhash_signatures(bags, n_bands * rows_per_band).reshape(
        bags.n_texts, rows_per_band, n_bands
    )
    keys = _mix_hash(np.arange(n_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = _mix_hash(keys + components[:, row])
    return to_list_array(keys.view(np.int64).ravel(), np.full(bags.n_texts, n_bands))
