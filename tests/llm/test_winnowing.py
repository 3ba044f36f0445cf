import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, regexp_replace

from ebbline.llm import decontamination, jobs, jobs_sql
from ebbline.llm.decontamination import drop_contaminated, find_contamination
from ebbline.llm.fingerprints import (
    DEFAULT_WINNOWING,
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    shared_ngrams,
)
from ebbline.llm.winnowing import Winnowing
from ebbline.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_native_plan,
    run_corpus_sql,
    documents,
    random_words,
    collect_sorted_rows,
)
from tests.support import assert_same_rows


def reference_winnow(words, gram, window):
    """Apply standard winnowing: compute a rolling hash over the words and keep each window's rightmost minimum."""

    def rotate_left(value, bits):
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    word_hashes += [0] * (gram - len(word_hashes)) * bool(words)
    hashes, rolling_hash = [], 0
    for i, value in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ value
            ^ (rotate_left(word_hashes[i - gram], gram) if i >= gram else 0)
        )
        hashes += [int.from_bytes(rolling_hash.to_bytes(8)[:4], signed=True)] * (
            i >= gram - 1
        )
    windows = (
        range(len(hashes))[i : i + window]
        for i in range(max(len(hashes) - window + 1, bool(words)))
    )
    return [
        (hashes[i], i)
        for i in sorted(
            {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
        )
    ]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def brute_force_hits(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(len(item), 10)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for i in (
            i
            for i in range(len(words))
            if size and tuple(words[i : i + size]) in windows
        ):
            hit_positions.update(range(i, i + size))
            matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("gram, window", [(1, 1), (2, 3), (4, 6), (5, 4), (7, 9)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    rng = random.Random(gram)
    texts = [rng.choices("abc"[: 1 + size % 3], k=size) for size in range(45)] + [
        random_words(1, 500)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    fingerprints = dict(
        collect_sorted_rows(
            fingerprint_documents(docs, winnowing=Winnowing(gram, window)),
            "doc_id",
            "fingerprint",
        )
    )
    assert fingerprints == {
        n: reference_winnow(words, gram, window) for n, words in enumerate(texts)
    }


def test_locates_every_shared_passage_of_guaranteed_length(spark):
    def make_text_with_passage(passage_seed, seed, start):
        return " ".join(
            random_words(seed, start)
            + random_words(passage_seed, DEFAULT_WINNOWING.guarantee)
            + random_words(7 * seed, 9)
        )

    rows = [
        (
            n,
            make_text_with_passage(n, 100 + n, n),
            make_text_with_passage(n, 200 + n, 60 - n),
        )
        for n in range(60)
    ]
    pairs = create_small_df(spark, rows, "start int, one string, other string")
    for start, shared in pairs.select(
        "start", shared_ngrams(fingerprint("one"), fingerprint("other"))
    ).collect():
        assert shared and all(
            start <= ngram.position < start + DEFAULT_WINNOWING.window
            for ngram in shared
        )


def test_shared_ngrams_match_brute_force_on_repetitive_empty_and_long_texts(spark):
    rng = random.Random(3)
    long_doc = [f"w{n}" for n in range(100_000)]
    pairs = [
        (rng.choices("abc", k=size), rng.choices("abc", k=40))
        for size in range(0, 200, 9)
    ]
    pairs += [
        ([], []),
        (["one"], []),
        (["one"], ["one"]),
        (long_doc, long_doc[50_000:] + long_doc[:9]),
    ]
    rows = [
        (n, " ".join(left) or None, " ".join(right))
        for n, (left, right) in enumerate(pairs)
    ]
    texts = create_small_df(spark, rows, "n int, one string, other string")
    actual = dict(
        texts.select(
            "n", shared_ngrams(fingerprint("one"), fingerprint("other"))
        ).collect()
    )
    for n, pair in enumerate(pairs):
        left, right = (
            reference_winnow(words, DEFAULT_WINNOWING.gram, DEFAULT_WINNOWING.window)
            for words in pair
        )
        right_hashes = {value for value, _ in right}
        assert actual[n] == [
            (value, position) for value, position in left if value in right_hashes
        ]


def test_fingerprints_and_similarity_of_edge_case_rows(odd_docs, no_docs):
    variants = {
        "spaced": regexp_replace("text", " ", " \n"),
        "half": F.left("text", length("text") / 2),
    }
    fingerprinted = fingerprint_documents(
        odd_docs.withColumns(variants), {name: name for name in [*variants, "key"]}
    )
    assert_native_plan(fingerprinted)
    columns = (
        "doc_id",
        format_fingerprint(col("fingerprint")).alias("shown"),
        "near_spaced",
        "near_half",
        "near_key",
    )
    rows = fingerprinted.select(*columns).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        (row.near_spaced, row.near_key) for row in rows
    } == {(1, 0)}
    assert [by_id[n].shown for n in (1, 2, 3, 4)] == [
        "",
        "",
        "",
        f"0:{reference_winnow(['one'], 4, 6)[0][0] % 2**32:X}",
    ]
    assert by_id[-6].near_half == pytest.approx(0.5, abs=0.02)
    assert fingerprint_documents(no_docs).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_contamination_matches_brute_force(
    spark, monkeypatch, without_broadcasts, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    # A two-letter vocabulary produces many ties, overlaps and near misses.
    items = [
        (size, " ".join(rng.choices("ab", k=size)))
        for size in (5, 7, 8, 9, 10, 11, 30, 60)
    ]
    items += [
        (1, "ONE"),
        (2, "34, 46"),
        (3, "ünïcode İ ΟΔΟΣ"),
        (4, "İ ΟΔΟΣ 😀"),
        (4, "id at all"),
        (4, "id at all"),
    ]
    items += [
        (None, "other words"),
        (70, None),
        (71, "?!"),
        (72, LONG_TEXT[-200:]),
        (73, "a " * 12),
    ]
    rows = [
        (n, rng.choice([" ", ", ", "_\n"]).join(rng.choices("abAB", k=n)))
        for n in range(10, 120)
    ]
    rows += [*EDGE_CASE_ROWS, (200, "a " * 9), (201, "a " * 40)]
    docs = documents(spark, rows)

    results = find_contamination(docs, make_benchmark_df(spark, items)).collect()
    hit_positions = [
        [i for span in row.spans for i in range(span.start, span.end)]
        for row in results
    ]
    actual = [
        (row.doc_id, row.n_words, hits, row["items"])
        for row, hits in zip(results, hit_positions, strict=True)
    ]
    assert sorted(actual, key=repr) == sorted(
        ((n, *brute_force_hits(text, items)) for n, text in set(rows)), key=repr
    )
    assert [(row.n_hit, row.contaminated) for row in results] == [
        (len(hits), bool(hits)) for hits in hit_positions
    ]
    assert all(
        left.end < right.start
        for row in results
        for left, right in zip(row.spans, row.spans[1:])
    )


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    item = random_words(0, 30)
    rows = [
        (100 * size + i, f"So, {' '.join(item[i : i + size]).upper()}.")
        for size in (9, 10)
        for i in range(21)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    decontaminated = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert_native_plan(decontaminated)
    assert decontaminated.columns == docs.columns
    assert Counter(collect_sorted_rows(decontaminated, "doc_id", "text")) == Counter(
        [*rows[:21], *EDGE_CASE_ROWS]
    )


def test_window_hashing_uses_codegen_without_shuffling_text(spark, data_dir):
    results = jobs.benchmark_contamination(spark, data_dir)
    results.collect()
    plan = (
        results._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"\*\(\d+\) Generate", plan)) == plan.count("Generate") == 2
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["doc_id"]


def test_empty_inputs_produce_no_contamination(spark, odd_docs, no_docs):
    results = find_contamination(odd_docs, make_benchmark_df(spark, []))
    assert collect_sorted_rows(results, "n_hit", "items", "contaminated") == [
        (0, [], False)
    ] * len(set(EDGE_CASE_ROWS))
    assert find_contamination(no_docs, make_benchmark_df(spark, [(1, "one")])).isEmpty()


def test_benchmark_contamination_job_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, jobs_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, data_dir).toArrow(), expected)
