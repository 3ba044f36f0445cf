"""A toxicity classifier trained on confirmed toxic texts and an unlabelled corpus.

The features are stems: the 3- to 16-byte prefixes of each lowercased word, plus the whole word if it is at most 16
bytes. Stems let inflected forms share weights in any language. A feature's value is the stem's term frequency divided
by the square root of the text's length, so that a toxic passage still registers in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from ebbline.llm.frames import text_or_empty, with_struct_fields
from ebbline.llm.positive_unlabelled import SparseRows, fit_weights, score_from_margin
from ebbline.llm.text import (
    WordIndex,
    letters_only,
    to_list_array,
    map_chunks,
    indices_within_runs,
    to_struct_array,
    make_text_udf,
    utf8_bytes,
)
from ebbline.operators.sampling import is_in_bottom_k
from ebbline.sources.scratch import materialise, scratch_scope

TOXICITY_THRESHOLD = 0.7
SHORTEST_STEM, LONGEST_STEM = 3, 16
SAMPLE_CHUNK_BYTES = 2**21
# The offset basis (as a signed integer) and the prime of the 64-bit FNV-1a hash.
FNV_BASIS = -3750763034362895579
FNV_PRIME = 0x100000001B3

# Feature selection thresholds: the cap on a stem's count per text, the minimum ratio of its frequency in toxic texts
# to that in other texts, and the minimum log-likelihood ratio.
VOTES_PER_TEXT = 3
MIN_ENRICHMENT = 2.0
MIN_EVIDENCE = 6.0


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on the number of distinct positive texts, unlabelled texts and stems used for training.

    Texts are sampled by a seeded hash. The limits bound the data collected to the driver; scoring is not limited.
    """

    positives: int = 5_000
    unlabelled: int = 20_000
    stems: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over hashed stem features."""

    stems: pd.Index
    weights: np.ndarray

    def score(self, text: str | Column) -> Column:
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        words = WordIndex(letters_only(texts))
        word_indices, stem_indices = _lookup_stems(words.distinct, self.stems)
        word_weights = np.bincount(
            word_indices, self.weights[stem_indices], len(words.distinct)
        )
        return pa.array(
            score_from_margin(words.sum_per_text(word_weights) * _length_factor(words))
        )


def fit_toxicity(
    toxic: DataFrame,
    corpus: DataFrame,
    prior: float,
    bounds: SampleBounds = SampleBounds(),
    text_column: str = "text",
) -> ToxicityClassifier:
    """Fit a classifier on confirmed toxic texts and an unlabelled corpus whose estimated toxic fraction is ``prior``.

    Texts are deduplicated, and null is treated as an empty string. If either DataFrame is empty, or no stem is
    enriched in the toxic texts, the classifier gives every text the minimum score.
    """
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie strictly between 0 and 1")
    toxic, corpus = (
        _key_by_text_hash(texts, text_column, bounds.seed) for texts in (toxic, corpus)
    )
    texts = toxic.withColumn("known", lit(True)).union(
        corpus.withColumn("known", lit(False))
    )
    with scratch_scope():
        keys = texts.groupBy("key").agg(
            F.max("known").alias("positive"), (~F.min("known")).alias("unlabelled")
        )
        return _fit_classifier(texts.drop("known"), materialise(keys), prior, bounds)


def fit_toxicity_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    text_column: str = "text",
) -> ToxicityClassifier:
    """Fit as in ``fit_toxicity``, using ``labels`` (``doc_id``, ``toxic``) for a random sample of the documents.

    Texts labelled 1 at least once are the positives, and all texts are unlabelled examples. Labels of 0 are used only
    to estimate the prior. Null labels, null ids and labels with no matching document are ignored.
    """
    texts = _key_by_text_hash(docs, text_column, bounds.seed, "doc_id")
    with scratch_scope():
        doc_labels_df = materialise(
            labels.groupBy("doc_id").agg(
                F.max(col("toxic").cast("int") == 1).alias("toxic")
            )
        )
        labelled_df = texts.drop("text").join(doc_labels_df, "doc_id", "left")
        keys = materialise(
            labelled_df.groupBy("key").agg(F.max("toxic").alias("positive"))
        )
        n_toxic, n_labelled = keys.agg(count_if("positive"), count("positive")).first()
        keys = keys.fillna(False).withColumn("unlabelled", lit(True))
        return _fit_classifier(
            texts.drop("doc_id"), keys, (n_toxic + 1) / (n_labelled + 2), bounds
        )


def score_toxicity(
    docs: DataFrame,
    classifier: ToxicityClassifier,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Texts are scored without truncation or a shuffle. Null and empty texts get the minimum score.
    """
    score = classifier.score(text_column)
    return with_struct_fields(
        docs,
        struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )


def _key_by_text_hash(
    docs: DataFrame, text_column: str, seed: int, *extra_columns: str
) -> DataFrame:
    text = text_or_empty(text_column)
    return docs.select(
        xxhash64(lit(seed), text).alias("key"), text.alias("text"), *extra_columns
    )


def _fit_classifier(
    texts: DataFrame, keys: DataFrame, prior: float, bounds: SampleBounds
) -> ToxicityClassifier:
    """Sample texts and fit a classifier. ``keys`` flags each distinct text as ``positive``, ``unlabelled`` or both."""
    sample_sizes = {"positive": bounds.positives, "unlabelled": bounds.unlabelled}
    totals = keys.agg(
        *(count_if(subset).alias(subset) for subset in sample_sizes)
    ).first()
    sample_flags = {
        subset: col(subset)
        & is_in_bottom_k(keys.where(subset), col("key"), size, totals[subset])
        for subset, size in sample_sizes.items()
    }
    sampled_keys_df = keys.withColumns(sample_flags).where("positive OR unlabelled")
    sample = materialise(texts.join(broadcast(sampled_keys_df), "key").distinct())

    n_positives = min(bounds.positives, totals.positive)
    selected_stems = (
        _select_enriched_stems(sample, n_positives, prior, bounds.stems)
        if n_positives and totals.unlabelled
        else []
    )
    stems = pd.Index([row.stem for row in selected_stems], dtype=np.int64)
    if not selected_stems:
        return ToxicityClassifier(stems, np.zeros(0))
    features_udf = make_text_udf(
        partial(_extract_features, stems),
        "array<struct<stem: int, value: float>>",
        SAMPLE_CHUNK_BYTES,
    )
    examples = (
        sample.withColumn("features", features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("key")
    )
    positives, unlabelled = (
        _to_sparse_rows(examples.filter(examples[subset])) for subset in sample_sizes
    )
    return ToxicityClassifier(
        stems,
        fit_weights(
            positives,
            unlabelled,
            prior,
            np.array([row.trust for row in selected_stems]),
        ),
    )


def _select_enriched_stems(
    sample: DataFrame, n_positives: int, prior: float, limit: int
) -> list[Row]:
    """Return the top stems enriched in the positives by ``trust``, which rises with log-likelihood ratio and purity."""
    partial_counts_df = map_chunks(
        sample,
        "text",
        _count_votes,
        "stem long, texts long, own long, n long",
        SAMPLE_CHUNK_BYTES,
    )
    counts_df = materialise(
        partial_counts_df.groupBy("stem").agg(
            *(F.sum(c).alias(c) for c in ("texts", "own", "n"))
        )
    )
    pos_share = counts_df.agg(try_divide(F.sum("own"), F.sum("n"))).first()[0]
    if pos_share in (None, 0, 1):
        return []
    pos_count = col("own")
    other_count = col("n") - col("own")
    n = col("n")
    llr = pos_count * log(pos_count / (n * pos_share)) + coalesce(
        other_count * log(other_count / (n * (1 - pos_share))), lit(0.0)
    )
    # The expected share of a stem's count from labelled positives, if the stem occurs only in toxic texts.
    pure_share = pos_share / (pos_share + prior * (1 - pos_share))
    purity = least((pos_count / n - pos_share) / (pure_share - pos_share), lit(1.0))
    return (
        counts_df.where(
            (col("texts") > 1)
            & (pos_count / pos_share >= MIN_ENRICHMENT * other_count / (1 - pos_share))
        )
        .where(llr >= MIN_EVIDENCE)
        .select("stem", (purity**2 * llr / (llr + 2 * n_positives)).alias("trust"))
        .orderBy(desc("trust"), "stem")
        .take(limit)
    )


def _count_votes(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        words = WordIndex(letters_only(chunk["text"]))
        word_indices, hashes = _hash_stems(words.distinct)
        stem_indices, stems = pd.factorize(hashes)
        text_indices, stem_indices, counts = _count_stems(
            words, word_indices, stem_indices
        )
        capped_counts = np.minimum(counts, VOTES_PER_TEXT)
        is_positive = np.array(chunk["positive"])[text_indices]
        metrics = {
            "texts": is_positive,
            "own": capped_counts * is_positive,
            "n": capped_counts,
        }
        sums = {
            name: np.bincount(stem_indices, values).astype(np.int64)
            for name, values in metrics.items()
        }
        yield pa.record_batch({"stem": stems} | sums)


def _extract_features(stems: pd.Index, texts: pa.Array) -> pa.Array:
    words = WordIndex(letters_only(texts))
    text_indices, stem_indices, counts = _count_stems(
        words, *_lookup_stems(words.distinct, stems)
    )
    features = to_struct_array(
        stem=stem_indices.astype(np.int32),
        value=(counts * _length_factor(words)[text_indices]).astype(np.float32),
    )
    return to_list_array(features, np.bincount(text_indices, minlength=len(texts)))


def _to_sparse_rows(examples: pa.Table) -> SparseRows:
    features = examples["features"].combine_chunks()
    stems, values = features.flatten().flatten()
    return SparseRows(
        len(features),
        pc.list_parent_indices(features).to_numpy(),
        stems.to_numpy(),
        values.to_numpy(),
    )


def _length_factor(words: WordIndex) -> np.ndarray:
    """Return each text's length normalisation factor: 1 for 80 words, up to about 2.2 for the shortest texts."""
    return 10 / np.sqrt(words.lengths + 20)


def _hash_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash for every stem of every word."""
    data, sizes = utf8_bytes(words)
    starts = np.cumsum(sizes) - sizes
    active_indices = np.arange(len(sizes))
    hashes = np.full(len(sizes), FNV_BASIS)
    results = []
    for length in range(1, LONGEST_STEM + 1):
        hashes = (hashes ^ data[starts[active_indices] + length - 1]) * FNV_PRIME
        is_word_end = sizes[active_indices] == length
        results.append((active_indices[is_word_end], ~hashes[is_word_end]))
        if length >= SHORTEST_STEM:
            results.append((active_indices, hashes))
        active_indices = active_indices[~is_word_end]
        hashes = hashes[~is_word_end]
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _lookup_stems(words: pa.Array, stems: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    word_indices, hashes = _hash_stems(words)
    stem_indices = stems.get_indexer(hashes)
    return word_indices[stem_indices >= 0], stem_indices[stem_indices >= 0]


def _count_stems(
    words: WordIndex, word_indices: np.ndarray, stem_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count stems per text, given the stems of each distinct word. Return text indices, stem indices and counts."""
    stems_per_word = np.bincount(word_indices, minlength=len(words.distinct))
    repeats = stems_per_word[words.codes]
    positions = np.repeat(
        (np.cumsum(stems_per_word) - stems_per_word)[words.codes], repeats
    ) + indices_within_runs(repeats)
    stem_occurrences = stem_indices[np.argsort(word_indices, kind="stable")][positions]
    packed_keys, counts = np.unique(
        (np.repeat(words.owners, repeats) << 32) | stem_occurrences, return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
