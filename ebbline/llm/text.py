"""Vectorised text processing within Spark tasks, using Arrow and NumPy arrays.

Words repeat in natural text, so expensive operations run once per distinct word in a chunk and the results are mapped
back to each occurrence. Python workers are reused across tasks, so they release unused memory after every batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ebbline.llm.frames import sanitize_utf8

# Transfer buffers grow by doubling, so keep the batch size just under a power of two.
BATCH_BYTES = 7 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 8 * 2**20
ROW_BYTES = 64

_BLANK_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, since several copies of each batch are held off-heap."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row ranges, each of at most ``chunk_bytes`` plus one text. Texts are never split."""
    if not len(texts):
        return [slice(0, 0)]
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    n_chunks = -(-end_offsets[-1] // chunk_bytes)
    boundaries = np.unique(
        np.searchsorted(
            end_offsets,
            np.arange(n_chunks + 1) * end_offsets[-1] // n_chunks,
            side="right",
        )
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[str | Column], Column]:
    """Return a column function that cleans texts with ``sanitize_utf8`` and applies ``func`` to them in chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_range]) for row_range in chunk_ranges(texts, chunk_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    limit_arrow_batch_size(SparkSession.active())
    return lambda text: arrow_udf(apply_in_chunks, result_type)(sanitize_utf8(text))


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting each partition into chunks by the byte size of ``column``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[row_range]
                for row_range in chunk_ranges(batch[column], chunk_bytes)
            )
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based indices within each run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters and combining marks with spaces."""
    # ASCII characters are frequent, and a translation table replaces them many times faster than a regex.
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
    )
    validity, offsets, data = lowercased.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_BLANK_ASCII_NON_LETTERS))
    return pa.Array.from_buffers(
        lowercased.type,
        len(lowercased),
        [validity, offsets, translated],
        offset=lowercased.offset,
    )


class WordIndex:
    """The dictionary-encoded words of an array of texts, split on ASCII whitespace.

    ``codes`` lists all occurrences in order, as indices into ``distinct``. ``lengths`` holds each text's word count.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.lengths: np.ndarray = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, word_values[self.codes], len(self.lengths)
        ).astype(np.float64)


def count_words(
    texts: DataFrame, normalise: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Aggregate ``(label, text)`` rows into ``(label, word, n)`` counts. The empty word is the end-of-text marker.

    Counts are pre-aggregated per chunk before the shuffle, so frequent words do not cause skew.
    """

    def count_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for label in chunk["label"].unique():
                words = WordIndex(
                    normalise(chunk["text"].filter(pc.equal(chunk["label"], label)))
                )
                vocabulary = pa.concat_arrays(
                    [words.distinct, pa.array([""], words.distinct.type)]
                )
                counts = np.append(np.bincount(words.codes), len(words.lengths))
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(counts)),
                        "word": vocabulary,
                        "n": counts,
                    }
                )

    texts = texts.withColumn("text", sanitize_utf8("text"))
    partial_counts_df = map_chunks(
        texts, "text", count_chunks, "label string, word string, n long"
    )
    return partial_counts_df.groupBy("label", "word").agg(F.sum("n").alias("n"))
