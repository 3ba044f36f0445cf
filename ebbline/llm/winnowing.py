"""Winnowing as column expressions (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

Every run of ``gram`` words is hashed, and each run of ``window`` such hashes keeps its least, the rightmost on a
tie. What a window keeps depends on nothing outside it, so two texts that share ``gram + window - 1`` consecutive
words keep the same gram at the same place within those words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    coalesce,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

from ebbline.llm.frames import let

MAX_POSITION = 2**32 - 1


@dataclass(frozen=True)
class Winnowing:
    gram: int
    window: int

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be positive")

    @property
    def guarantee(self) -> int:
        """The number of shared words from which a match is certain."""
        return self.gram + self.window - 1

    def marks(self, words: Column) -> Column:
        """The kept grams of an array of words, in order. ``hash_of`` and ``position_of`` take a mark apart.

        Fewer words than a gram make one gram, fewer grams than a window one window, and no words no marks.
        """
        hashes = let(transform(words, lambda word: xxhash64(word)), self._gram_hashes)
        # A mark is the upper half of a hash above the position counted backwards, so that ties go to the right.
        grams = transform(
            hashes, lambda value, at: value.bitwiseOR(MAX_POSITION).bitwiseXOR(at)
        )
        return array_distinct(
            let(
                grams,
                lambda all_: _trim_partial_windows(
                    all_, _rolling_min(all_, self.window), self.window
                ),
            )
        )

    def _gram_hashes(self, hashes: Column) -> Column:
        return _trim_partial_windows(
            hashes, _rolling_hashes(hashes, self.gram), self.gram
        )


def unpack_hash(mark: Column) -> Column:
    return shiftright(mark, 32).cast("int")


def unpack_position(mark: Column) -> Column:
    """The number of words before the gram."""
    return bitwise_not(mark).bitwiseAND(MAX_POSITION).cast("int")


def _rolling_hashes(hashes: Column, length: int) -> Column:
    """The cyclic polynomial hash (Cohen, 1997) of the run that starts at each place; words beyond the end are zero.

    Each word rotates the hash by one bit and is added by exclusive or. Arrays have no running scan, so the hash
    rolls forward by doubling: that of a run extends that of its first half by that of its second.
    """
    if length == 1:
        return hashes

    def extend(heads: Column, head_length: int, tails: Column) -> Column:
        bits = (length - head_length) % 64

        def roll(head: Column, tail: Column) -> Column:
            rotated = shiftleft(head, bits).bitwiseOR(
                shiftrightunsigned(head, 64 - bits)
            )
            return rotated.bitwiseXOR(coalesce(tail, lit(0)))

        return zip_with(heads, _drop_first(tails, head_length), roll)

    if length % 2:
        return extend(_rolling_hashes(hashes, length - 1), length - 1, hashes)
    return let(
        _rolling_hashes(hashes, length // 2),
        lambda halves: extend(halves, length // 2, halves),
    )


def _rolling_min(values: Column, length: int) -> Column:
    """The least of the run that starts at each place, from those of two runs of half the length."""
    if length == 1:
        return values
    half = (length + 1) // 2
    return let(
        _rolling_min(values, half),
        lambda least: zip_with(least, _drop_first(least, length - half), _pairwise_min),
    )


def _pairwise_min(one: Column, other: Column) -> Column:
    return F.least(one, other)


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _trim_partial_windows(values: Column, by_start: Column, length: int) -> Column:
    """Drop the runs that reach beyond the end of ``values``, except for the first."""
    return F.slice(by_start, 1, greatest(size(values) - length + 1, lit(1)))
