"""Column expressions for computing and comparing winnowing fingerprints of documents.

A fingerprint lists the selected n-grams and their positions, ignoring case and the amount of whitespace. Text is
split into words on whitespace, except that each Chinese or Japanese character counts as a separate word.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ebbline.llm.frames import let, text_or_empty
from ebbline.llm.winnowing import Winnowing, unpack_hash, unpack_position

# Detects every shared passage of at least 9 words, ignores those under 4, and selects about 2 in 7 n-grams.
DEFAULT_WINNOWING = Winnowing(gram=4, window=6)
WORD_PATTERN = r"[^\s\u3040-\u9FFF]+|[\u3040-\u9FFF]"
SENTINEL_POSITIONS = -1, 2**31 - 1


def fingerprint(text: str | Column, winnowing: Winnowing = DEFAULT_WINNOWING) -> Column:
    """Return an array of ``(hash, position)`` sorted by position. Null, empty or blank text gives an empty array."""
    packed_hashes = winnowing.marks(
        regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0)
    )
    return transform(
        packed_hashes,
        lambda packed: _fingerprint_entry(unpack_hash(packed), unpack_position(packed)),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1 if both are empty."""
    intersection = array_intersect(left["hash"], right["hash"])
    union = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def shared_ngrams(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash is also in ``right``, locating every sufficiently long shared passage.

    Each common hash gets two sentinel entries with out-of-range positions. A single sort then places the matching
    entries between them, avoiding a per-entry search that would be quadratic in the text length.
    """

    def make_sentinels(hash_value: Column) -> Column:
        return array(
            *(
                _fingerprint_entry(hash_value, lit(position))
                for position in SENTINEL_POSITIONS
            )
        )

    def select_between_sentinels(entries: Column) -> Column:
        def find_indices(position: int) -> Column:
            return array_compact(
                transform(
                    entries, lambda entry, idx: when(entry["position"] == position, idx)
                )
            )

        index_ranges = zip_with(
            *map(find_indices, SENTINEL_POSITIONS),
            lambda start, end: sequence(start + 1, end - 1),
        )
        return transform(flatten(index_ranges), lambda idx: entries[idx])

    common_hashes = array_intersect(left["hash"], right["hash"])
    matches = let(
        sort_array(concat(left, flatten(transform(common_hashes, make_sentinels)))),
        select_between_sentinels,
    )
    return array_sort(matches, lambda a, b: a["position"] - b["position"])


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` entries, with hashes in hexadecimal."""
    formatted = transform(
        entries,
        lambda e: concat(
            e["position"], lit(":"), F.hex(e["hash"].bitwiseAND(2**32 - 1))
        ),
    )
    return array_join(formatted, " ")


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    winnowing: Winnowing = DEFAULT_WINNOWING,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``fingerprint`` of the full text to every row, without a shuffle.

    ``compare_with`` maps names to additional text columns. Each adds ``<name>_fingerprint`` and ``near_<name>``, its
    Jaccard similarity to ``fingerprint``. Existing columns with these names are overwritten. Null text is treated as
    empty, identical texts have identical fingerprints, and duplicate rows are kept.
    """
    comparison_columns = compare_with or {}
    source_columns = {"fingerprint": text_column} | {
        f"{name}_fingerprint": column for name, column in comparison_columns.items()
    }
    return docs.withColumns(
        {
            name: fingerprint(column, winnowing)
            for name, column in source_columns.items()
        }
    ).withColumns(
        {
            f"near_{name}": jaccard_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in comparison_columns
        }
    )


def _fingerprint_entry(hash_value: Column, position: Column) -> Column:
    return struct(hash_value.alias("hash"), position.alias("position"))
