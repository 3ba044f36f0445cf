"""Tokenise documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ebbline.llm.frames import sanitize_utf8
from ebbline.llm.text import WordIndex, map_chunks, indices_within_runs

CHUNK_BYTES = 4 * 2**20
REMEMBERED_WORDS = 2**20
WORDS_PER_CALL = 4096

# The normalisers and pre-tokenizers of a lowercasing tokenizer with end-of-word markers.
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For words made of these letters, the steps above reduce to lowercasing and byte-level encoding.
PLAIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+"


class Encoder:
    """Encodes texts to exactly the same ids as the given ``tokenizers`` JSON definition, adding no special tokens.

    A tokenizer with end-of-word markers handles each word independently, so its words are encoded once and cached,
    which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(self._encode_any(texts.to_pylist()), self._ids.type)
        # The tokenizer lowercases plain words and splits off a trailing "." or "," anyway.
        # Doing it first reduces the number of distinct words.
        words = WordIndex(texts)
        is_plain = pc.match_substring_regex(
            words.distinct, f"^{PLAIN_WORD_PATTERN}[.,]?$"
        )
        normalised = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(words.distinct), ".", " ."), ",", " ,"
        )
        parts = WordIndex(
            pc.if_else(is_plain, normalised, words.distinct).cast(pa.string())
        )
        ids_by_part = self._look_up(parts.distinct).take(parts.codes)
        return _concat_list_groups(
            _concat_list_groups(ids_by_part, parts.lengths).take(words.codes),
            words.lengths,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        self._words, self._ids = (
            self._words[:REMEMBERED_WORDS],
            self._ids[:REMEMBERED_WORDS],
        )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(
                words.take(cache_misses), f"^{PLAIN_WORD_PATTERN}$"
            ),
            bool,
        )
        plain_misses = cache_misses[is_plain]
        other_misses = cache_misses[~is_plain]
        encoded = (
            pa.array(
                encode(
                    words.take(indices[start : start + WORDS_PER_CALL])
                    .to_numpy(False)
                    .tolist()
                ),
                self._ids.type,
            )
            for encode, indices in (
                (self._encode_plain, plain_misses),
                (self._encode_any, other_misses),
            )
            for start in range(0, len(indices), WORDS_PER_CALL)
        )
        cache_misses = np.append(plain_misses, other_misses)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        """Encode lowercased plain words by calling the tokenizer's model directly."""
        ((byte_encoded, _),) = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(",".join(words))
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(word)] for word in byte_encoded.split(",")
        ]

    def _encode_any(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def tokenises_words_independently(tokenizer_json: str) -> bool:
    """Return whether the tokenizer has the known config that drops whitespace and never merges across it."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    piece_tokens: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, append ``end_id``, and split it into pieces of up to ``piece_tokens``, without a shuffle.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with null ids
    are encoded as usual, and other columns are ignored. The tokenizer file is only needed on the driver.
    """
    if piece_tokens < 1:
        raise ValueError("a piece holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = tokenises_words_independently(tokenizer_json)

    def tokenise_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks:
            encoder = encoder or Encoder(tokenizer_json, by_word)
            yield _split_into_pieces(
                chunk["doc_id"], encoder.encode(chunk["text"]), piece_tokens, end_id
            )

    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_utf8(text_column).alias("text")
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_chunks(texts, "text", tokenise_chunks, schema, CHUNK_BYTES)


def _concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.append(0, np.cumsum(group_sizes))), lists.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, piece_tokens: int, end_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype("<u4", copy=False)
    piece_counts = token_counts // piece_tokens + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = indices_within_runs(piece_counts)
    starts = piece_indices * piece_tokens
    lengths = np.minimum(token_counts[doc_indices] + 1 - starts, piece_tokens)
    byte_offsets = pa.py_buffer(
        np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(starts), [None, byte_offsets, pa.py_buffer(ids)]
            ),
        }
    )
