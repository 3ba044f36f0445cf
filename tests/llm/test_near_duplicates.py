import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import jobs, near_duplicates
from ebbline.llm.bag_minhash import (
    occurrence_tokens,
    build_shingle_bags,
    compute_minhash_signatures,
)
from ebbline.llm.components import connected_components
from ebbline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from ebbline.session import create_small_df
from ebbline.sources.scratch import materialise
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_words,
    collect_sorted_rows,
    read_input_table,
)


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    return find_connected_components(bags, edges)


def replace_words(words, positions, tag):
    return [f"{tag}-{i}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize(
    "one, other",
    [((1, 1, 0), (0, 1, 1)), ((3, 5, 1), (7, 2, 1)), ((100, 0, 9), (37, 11, 9))],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    texts = [
        " ".join(
            f"{name}{n}"
            for name, weight in zip("abc", weights, strict=True)
            for _ in range(weight)
        )
        for n in range(200)
        for weights in (one, other)
    ]
    signatures = compute_minhash_signatures(build_shingle_bags(pa.array(texts), 1), 128)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one two", "a b " * 40, " ".join(random_words(0, 900))]
    batched = compute_minhash_signatures(build_shingle_bags(pa.array(texts), 5), 240)
    assert np.array_equal(
        batched,
        np.vstack(
            [
                compute_minhash_signatures(build_shingle_bags(pa.array([text]), 5), 240)
                for text in texts
            ]
        ),
    )


def test_occurrence_token_overlap_matches_bag_intersection():
    texts = ["a b " * 40, "A b " * 25 + "c"]
    left, right = map(
        set, occurrence_tokens(build_shingle_bags(pa.array(texts), 5)).to_pylist()
    )
    assert (len(left), len(left & right)) == (
        count_shingles(texts[0]).total(),
        (count_shingles(texts[0]) & count_shingles(texts[1])).total(),
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(
        materialise(create_small_df(spark, edges, "a long, b long"))
    )
    assert collect_sorted_rows(roots) == sorted(
        ((node, root) for node, root in expected.items() if node != root), key=repr
    )


def test_adversarial_clusters_match_brute_force(spark, without_broadcasts):
    rng = random.Random(3)
    base = random_words(1, 150)
    template = random_words(2, 120)
    boundary = random_words(3, 54)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)), n)
        for n in range(60)
    ]
    texts += [template + random_words(100 + n, rng.randint(5, 40)) for n in range(60)]
    # Near-duplicate pairs unlike the rest of their large LSH buckets, and a transitive chain with dissimilar ends.
    texts += [template + random_words(200 + n // 2, 29) + [str(n)] for n in range(10)]
    texts += [
        replace_words(random_words(4, 150), range(0, 20 * step, 10), "chain")
        for step in range(7)
    ]
    # Similarity of exactly 0.8, just below 0.8, and identical shingles with different counts.
    texts += [
        boundary,
        boundary[:44],
        boundary[11:],
        ["p", "q"] * 50,
        ["p", "q"] * 45,
        ["p", "q"] * 20,
    ]
    rows = list(
        zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    expected = brute_force_clusters(rows)
    assert 20 < len(set(expected.values())) < 120
    assert (
        dict(collect_sorted_rows(cluster_near_duplicates(documents(spark, rows))))
        == expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each verification call."""
    counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


def test_texts_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    rng, base = random.Random(1), random_words(1, 300)
    rows = [
        (n, " ".join(replace_words(base, rng.sample(range(5, 295, 5), 5), n)))
        for n in range(200)
    ]
    assert dict(
        collect_sorted_rows(cluster_near_duplicates(documents(spark, rows)))
    ) == brute_force_clusters(rows)
    assert sum(compared) < 500


def test_large_clusters_need_about_one_comparison_per_member(spark, compared):
    base = random_words(1, 200)
    passage = random_words(2, 70)
    texts = [base] * 600 + [replace_words(base, [n % 200], n) for n in range(600)]
    texts += [passage + random_words(10 + n, 20) for n in range(600)]
    clusters = dict(
        collect_sorted_rows(
            cluster_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
        )
    )
    assert (
        clusters == {n: 0 if n < 1200 else n for n in range(1800)}
        and sum(compared) < 1400
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} more"),
        (9, LONG_TEXT[:200_000]),
        (10, "one"),
        (None, "One"),
    ]
    docs = documents(spark, rows)
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (None, None),
        (-6, -6),
        (2**62, 2**62),
        (7, 7),
    ]
    expected += [(8, -6), (9, 9), (10, 4), (None, 4)]
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == sorted(
        expected, key=repr
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, 5, 5, None, None, -6, 2**62, 7, 9]
    )


def test_empty_input_produces_no_clusters(no_docs):
    assert collect_sorted_rows(cluster_near_duplicates(no_docs)) == []


def test_near_duplicates_job_matches_brute_force(spark, data_dir):
    docs = read_input_table(data_dir)[["doc_id", "text"]]
    expected = brute_force_clusters(docs.itertuples(index=False))
    assert len(set(expected.values())) < docs.text.nunique() < len(docs)
    assert dict(collect_sorted_rows(jobs.near_duplicates(spark, data_dir))) == expected
