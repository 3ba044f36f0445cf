"""Detect benchmark passages in training documents using only DataFrame functions.

A passage is ``span`` consecutive words of a benchmark item, or the whole item if it is shorter. Words are runs of
digits, ASCII letters and non-ASCII characters, with A to Z lowercased. Winnowing documents and items guarantees that
any shared passage contains a shared fingerprint. After joining on fingerprints, each candidate match is extended
word by word in both directions, so the result is exact even with hash collisions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ebbline.llm.frames import broadcast_if_small, text_or_empty
from ebbline.sources.scratch import materialise

MIN_MATCH_WORDS = 10
# Listing the characters individually compiles to a lookup table, which matches much faster than character ranges.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
OFFSET_BITS = 16
BROADCAST_BYTES = 256 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = MIN_MATCH_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, the merged ``spans`` of matched words (0-based, ``start`` inclusive, ``end``
    exclusive), their total length ``n_hit``, the sorted ``items``, and ``contaminated``. Texts are searched in full,
    and other columns are ignored. Null and empty texts have no words and never match. Rows with the same id (which
    may be null) and text produce one result. Benchmark rows that share an id count as one item. An item with a null
    id contributes to ``spans`` but is omitted from ``items``.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"),
        _text_digest(text_column).alias("key"),
        _words(text_column),
    )
    matches = _find_matches(
        texts.withColumn("n_words", size("words").cast("long")), benchmark, span
    )
    is_hit = col("is_hit")
    hits_by_doc = matches.groupBy("doc_id", "key", "n_words").agg(
        _merge_spans(collect_set(when(is_hit, struct("start", "end")))).alias("spans"),
        sort_array(collect_set(when(is_hit, col("item_id")))).alias("items"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, hit: total + hit["end"] - hit["start"],
    )
    contaminated = (size("spans") > 0).alias("contaminated")
    return hits_by_doc.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = MIN_MATCH_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns and any clean duplicate rows."""
    matches = _find_matches(
        docs.select(_text_digest(text_column).alias("key"), _words(text_column)),
        benchmark,
        span,
    )
    hits_by_text = (
        matches.filter(col("needed").isNotNull())
        .groupBy("key")
        .agg(bool_or("is_hit").alias("is_hit"))
    )
    contaminated_keys = broadcast_if_small(
        materialise(hits_by_text.filter("is_hit").select("key"))
    )
    return docs.join(
        contaminated_keys,
        _text_digest(docs[text_column]) == contaminated_keys["key"],
        "anti",
    )


def _text_digest(text: str | Column) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def _words(text: str) -> Column:
    lowercased = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, SEPARATORS), "").alias("words")


def _find_matches(documents: DataFrame, benchmark: DataFrame, span: int) -> DataFrame:
    """Return fingerprint matches between documents and benchmark items, with at least one row per document.

    Words match from ``start`` to ``end``, and ``is_hit`` is true if that range contains a full passage. Together the
    hits cover exactly the passage occurrences. Short items need denser fingerprints, so they are bucketed by length,
    rounded down to a power of two. Only non-empty buckets require a scan of the documents.
    """
    if not 1 <= span < 2**OFFSET_BITS:
        raise ValueError(f"a passage has from 1 to {2**OFFSET_BITS - 1} words")
    required_words = least(size("words"), lit(span))
    bucket = when(required_words == span, span).otherwise(
        F.pow(2, length(F.bin(required_words)) - 1).cast("int")
    )
    items = (
        benchmark.select("item_id", _words("text"))
        .withColumn("needed", required_words)
        .filter(col("needed") > 0)
    )
    buckets = sorted(
        min_words for (min_words,) in items.select(bucket).distinct().collect()
    ) or [span]
    return reduce(
        DataFrame.union,
        (
            _extend_matches(
                documents, items.filter(bucket == n), n, min(2 * n - 1, span)
            )
            for n in buckets
        ),
    )


def _extend_matches(
    documents: DataFrame, items: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    item_fingerprints = _extract_fingerprints(items, min_words, max_words).select(
        "hash", "item_id", "needed", "before", "onward"
    )
    item_fingerprints = materialise(item_fingerprints.distinct())
    row_bytes = (
        octet_length(concat_ws("", "item_id", "before", "onward")) + 32 * max_words + 64
    )
    if (item_fingerprints.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        item_fingerprints = broadcast(item_fingerprints)

    def common_prefix_length(column: str) -> Column:
        is_equal = zip_with(
            f"doc.{column}",
            f"item.{column}",
            lambda left, right: coalesce(left == right, lit(False)),
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    joined = (
        _extract_fingerprints(documents, min_words, max_words)
        .alias("doc")
        .join(item_fingerprints.alias("item"), "hash", "left")
    )
    start = col("position") - common_prefix_length("before")
    end = col("position") + common_prefix_length("onward")
    return (
        joined.filter(col("needed").isNotNull() | (col("window") == 0))
        .select(
            *documents.drop("words").columns,
            "item_id",
            "needed",
            start.alias("start"),
            end.alias("end"),
        )
        .withColumn("is_hit", col("end") - col("start") >= col("needed"))
    )


def _extract_fingerprints(
    texts: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Return one row per n-gram with the minimum hash in a window of ``min_words`` words (rightmost on ties).

    Each row includes the context that a passage of ``max_words`` words could cover: the words ``before`` the n-gram
    and from it ``onward``. Windows are exploded into rows of plain expressions, so this runs in generated code
    without copying the word array.
    """
    ngram_size = min(min_words, max(4, min_words // 2))
    window = col("window")
    last_window = greatest(size("words") - min_words, lit(0))
    windows = texts.withColumn("window", explode(sequence(lit(0), last_window)))
    # Offset 0 is the word before the window, so each row can also compute the previous window's minimum.
    word_hashes = {
        f"word_{offset}": xxhash64(get("words", window + (offset - 1)))
        for offset in range(min_words + 1)
    }
    ngram_hashes = {
        f"gram_{offset}": xxhash64(
            *list(word_hashes)[offset : offset + ngram_size]
        ).bitwiseOR(2**OFFSET_BITS - 1)
        - offset
        for offset in range(min_words - ngram_size + 2)
    }
    current_min, previous_min = (
        least(*names, lit(2**63 - 1))
        for names in (list(ngram_hashes)[1:], list(ngram_hashes)[:-1])
    )
    # Filter with explode: a predicate would be pushed below the hash projections and recompute each hash many times.
    new_min = explode(
        when((window == 0) | (current_min != previous_min), array(current_min))
    )
    fingerprints = (
        windows.withColumns(word_hashes)
        .withColumns(ngram_hashes)
        .withColumn("mark", new_min)
    )

    position = (
        window - 1 + bitwise_not("mark").bitwiseAND(2**OFFSET_BITS - 1).cast("int")
    )
    lookback = least(position, lit(max_words - ngram_size))
    return fingerprints.select(
        *texts.drop("words").columns,
        window,
        shiftright("mark", OFFSET_BITS).alias("hash"),
        position.alias("position"),
        reverse(F.slice("words", position - lookback + 1, lookback)).alias("before"),
        F.slice("words", position + 1, max_words).alias("onward"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever the next start exceeds the current end.
    """
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    candidate_gaps = zip_with(
        ends, F.slice(starts, 2, size(starts)), lambda end, start: array(end, start)
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap[0] < gap[1])
    return zip_with(
        concat(F.slice(starts, 1, 1), transform(gaps, lambda gap: gap[1])),
        concat(transform(gaps, lambda gap: gap[0]), F.slice(ends, -1, 1)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
