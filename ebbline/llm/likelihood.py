"""Document likelihood scoring under a subword language model and a word-count baseline.

Texts are ASCII-lowercased and split into words, followed by one end token. The model marginalises over all
segmentations into pieces of a public vocabulary. The baseline uses additive smoothing: a token has probability
``(c + 0.5) / (N + 0.5 * (V + 1))``, where ``c`` is its count among ``N`` training tokens, of which ``V`` are distinct.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from ebbline.llm.frames import temp_column_name, with_struct_fields
from ebbline.llm.lattice import (
    PieceVocabulary,
    fit_piece_weights,
    word_log_probabilities,
)
from ebbline.llm.text import (
    WordIndex,
    count_words,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from ebbline.sources.scratch import materialise

PSEUDO_COUNT = 0.5
# Limits on the frequent-word lookup table sent to each task. All other words are looked up with a join.
MAX_FREQUENT_WORDS = 2**18
MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Piece log-probabilities and training token counts. ``word_counts`` stores the end token as an empty string."""

    vocabulary: PieceVocabulary
    log_weights: np.ndarray
    word_counts: DataFrame
    train_texts: int
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    corpus: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    text_column: str = "text",
    iterations: int = 3,
) -> LanguageModel:
    """Count the tokens in the corpus and, unless ``iterations`` is 0, fit the piece weights to them.

    Duplicate rows each count, and null text is treated as empty. An empty corpus yields the vocabulary's prior.
    """
    texts = corpus.select(lit("").alias("label"), col(text_column).alias("text"))
    word_counts = materialise(count_words(texts, pc.ascii_lower))
    totals = word_counts.agg(
        F.sum(when(col("word") == "", col("n"))), F.sum("n"), count("*")
    ).first()
    log_weights = fit_piece_weights(word_counts, [""], vocabulary, iterations)
    return LanguageModel(
        vocabulary,
        log_weights,
        word_counts.select("word", "n"),
        *(total or 0 for total in totals),
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with likelihood scores, overwriting existing columns with the same names.

    ``score`` and ``base_score`` are the log10 probabilities of the whole text under the model and the baseline.
    ``n_tokens`` counts its tokens, ``n_known`` those seen in training, and ``train_tokens`` is N. A null or empty
    text is just an end token. No id column is required, so duplicate rows and nulls in other columns are preserved.

    Frequent words use a map-side lookup. Only rare words, which cannot cause skew, are shuffled and joined to the
    word counts table, so that table can be arbitrarily large.
    """
    frequent_words = (
        model.word_counts.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
        .filter(col("n") > _rare_count_threshold(model.word_counts))
        .toArrow()
    )
    score_udf = make_text_udf(
        partial(
            _score_texts,
            model.vocabulary,
            model.log_weights,
            frequent_words,
            model.train_texts,
        ),
        "n_tokens long, n_known long, log_counts double, score double, rare_words array<string>",
    )
    row_id_column = temp_column_name()
    partial_column = temp_column_name()
    rare_column = temp_column_name()
    indexed_docs = docs.withColumn(partial_column, score_udf(text_column)).withColumn(
        row_id_column, monotonically_increasing_id()
    )
    scored = materialise(indexed_docs.drop(text_column))

    rare_words = scored.select(
        row_id_column, explode(f"{partial_column}.rare_words").alias("word")
    ).join(model.word_counts, "word")
    # Cast to decimal so the sum does not depend on row order.
    correction = log10(col("n") / PSEUDO_COUNT + 1).cast("decimal(18, 14)")
    rare_totals = rare_words.groupBy(row_id_column).agg(
        struct(count("*").alias("n"), F.sum(correction).alias("gain")).alias(
            rare_column
        )
    )

    partial_scores = col(partial_column)
    rare_stats = col(rare_column)
    log_counts = partial_scores.log_counts + coalesce(
        rare_stats.gain.cast("double"), lit(0.0)
    )
    log_total = math.log10(
        model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    )
    scores = struct(
        partial_scores.n_tokens.alias("n_tokens"),
        (partial_scores.n_known + coalesce(rare_stats.n, lit(0))).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - partial_scores.n_tokens * log_total).alias("base_score"),
        partial_scores.score.alias("score"),
    )
    return with_struct_fields(
        scored.join(rare_totals, row_id_column, "left"), scores
    ).drop(row_id_column, partial_column, rare_column)


def _rare_count_threshold(word_counts: DataFrame) -> int:
    """Return the lowest count exceeded by at most ``MAX_FREQUENT_WORDS`` words, approximated with a log2 histogram."""
    histogram = word_counts.groupBy(floor(log2("n"))).agg(
        F.max("n").alias("highest"), count("*").alias("words")
    )
    n_words = 0
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.highest):
        n_words += bucket.words
        if n_words > MAX_FREQUENT_WORDS:
            return bucket.highest
    return 0


def _score_texts(
    vocabulary: PieceVocabulary,
    log_weights: np.ndarray,
    frequent_words: pa.Table,
    n_end_tokens: int,
    texts: pa.Array,
) -> pa.Array:
    """Score a chunk of texts. The baseline treats words outside ``frequent_words`` as unseen until the later join."""
    words = WordIndex(pc.ascii_lower(texts))
    (word_log_probs,) = word_log_probabilities(vocabulary, log_weights, words.distinct)
    end_log_prob = word_log_probabilities(
        vocabulary, log_weights, pa.array([""])
    ).item()
    counts = (
        frequent_words["n"]
        .take(pc.index_in(words.distinct, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero((counts == 0)[words.codes])
    n_rare = np.bincount(words.owners[rare_indices], minlength=len(texts))
    return to_struct_array(
        n_tokens=words.lengths + 1,
        n_known=words.lengths - n_rare + (n_end_tokens > 0),
        log_counts=words.sum_per_text(np.log10(counts + PSEUDO_COUNT))
        + math.log10(n_end_tokens + PSEUDO_COUNT),
        score=(words.sum_per_text(word_log_probs) + end_log_prob) / math.log(10),
        rare_words=to_list_array(
            words.distinct.take(words.codes[rare_indices]), n_rare
        ),
    )
