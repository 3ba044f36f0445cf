import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, when
from tokenizers import Tokenizer

from ebbline.llm import jobs, tokenising
from ebbline.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from ebbline.llm.text import resolve_tokenizer_path
from ebbline.llm.tokenising import (
    Encoder,
    tokenise_into_pieces,
    tokenises_words_independently,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    read_input_table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ.,' \n\t\x1c\x85\xa0ΣİßÉÿЙ×7😀漢́",
    "'s",
    "'ll",
    "it",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "...",
]


def expected_chunks(rows, tokenizer_name=jobs.TOKENIZER, chunk_size=4096):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, piece, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def assert_valid_packing(packed, capacity):
    for _, pieces in packed.sort_values(["offset", "length"]).groupby("sequence_id"):
        assert list(pieces.offset) == list(pieces.length.cumsum() - pieces.length)
        assert np.less_equal(
            [pieces.length.sum(), len(pieces), (pieces.length**2).sum()],
            capacity.limits,
        ).all()


def test_cached_word_encoding_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenising, "REMEMBERED_WORDS", 50)
    tokenizer_json = Path(resolve_tokenizer_path(jobs.TOKENIZER)).read_text()
    encoder = Encoder(tokenizer_json, by_word=True)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert tokenises_words_independently(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
        )
    )
    def assert_same_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_same_ids()


@pytest.mark.parametrize(
    "capacity, expected",
    [
        (SequenceCapacity(10), [0, 1, 0, 1, 1]),
        (SequenceCapacity(10, documents=2), [0, 1, 0, 1, 2]),
        (SequenceCapacity(10, attention=50), [0, 1, 1, 2, 2]),
        (SequenceCapacity(14), [0, 0, 1, 1, 1]),
    ],
)
def test_best_fit_respects_each_capacity_limit(capacity, expected):
    assert pack_best_fit(np.array([7, 6, 3, 2, 2]), capacity)[0].tolist() == expected


def test_capacity_weights_determine_best_fit_sequence():
    lengths = np.array([8, 3, 3, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, documents=3))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(10, documents=3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    with pytest.raises(ValueError):
        pack_best_fit(lengths, SequenceCapacity(10, attention=63))


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(odd_docs, name):
    capacity = SequenceCapacity(500, documents=3)
    pieces = tokenise_into_pieces(
        odd_docs, resolve_tokenizer_path(name), capacity.longest_piece, end_id=1
    )
    packed = pack_pieces(with_conflicting_columns(pieces), capacity, pool_pieces=300)
    expected = sorted(expected_chunks(EDGE_CASE_ROWS, name, 500), key=repr)
    assert collect_sorted_rows(packed, *pieces.columns) == expected
    assert_valid_packing(packed.toPandas(), capacity)

    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed).collect()
        for piece in sequence.pieces
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((row[0], row[1], row[4]) for row in expected), key=repr
    )


def test_skewed_doc_id_does_not_overfill_pool(spark, without_broadcasts):
    length = when(col("id") > 0, col("id") % 7 + 1).alias("length")
    pieces = spark.range(3000).select(
        greatest("id", lit(1500)).alias("doc_id"), lit(0).alias("piece"), length
    )
    packed = (
        pack_pieces(pieces, SequenceCapacity(16), pool_pieces=100).toPandas().fillna(0)
    )
    assert (
        len(packed) == 3000 and (packed.sequence_id // 2**32).value_counts().max() < 200
    )
    assert_valid_packing(packed, SequenceCapacity(16))


def test_empty_input_produces_no_sequences(no_docs):
    assert collect_sorted_rows(pack_pieces(jobs.tokenise_with_checksums(no_docs))) == []


def test_packing_plan_job_fills_sequences_with_one_shuffle(spark, data_dir):
    plan = jobs.packing_plan(spark, data_dir)
    assert plan._jdf.queryExecution().executedPlan().toString().count(" Exchange ") == 1
    packed = plan.toPandas()
    pieces = expected_chunks(
        read_input_table(data_dir)[["doc_id", "text"]].itertuples(index=False)
    )
    assert sorted(packed.iloc[:, :5].itertuples(index=False)) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert_valid_packing(packed, SequenceCapacity())
    assert packed.sequence_id.nunique() <= packed.length.sum() / 4096 + 2
