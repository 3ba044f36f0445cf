"""Language identification with one unigram model per language over a shared subword vocabulary.

Each model scores a text by marginalising over all segmentations, so languages can segment the same word
differently. Only letters are used: digits and punctuation say more about a text's source than its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ebbline.errors import DataCheckError
from ebbline.llm.frames import with_struct_fields
from ebbline.llm.lattice import (
    PieceVocabulary,
    fit_piece_weights,
    word_log_probabilities,
)
from ebbline.llm.text import (
    CHUNK_BYTES,
    WordIndex,
    count_words,
    letters_only,
    to_struct_array,
    make_text_udf,
)
from ebbline.sources.scratch import materialise, scratch_scope

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier holding each language's log prior (its share of training documents) and piece log-probabilities."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    log_shares: np.ndarray
    log_weights: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """Return a struct of ``lang_pred``, the most likely language, and ``score``, its posterior probability."""
        chunk_bytes = CHUNK_BYTES // (1 + len(self.languages) // 16)
        return make_text_udf(
            self._predict, "lang_pred string, score double", chunk_bytes
        )(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = WordIndex(letters_only(texts))
        word_log_probs = word_log_probabilities(
            self.vocabulary, self.log_weights, words.distinct
        )
        log_joint = (
            np.array([words.sum_per_text(log_probs) for log_probs in word_log_probs])
            + self.log_shares[:, None]
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_language_identifier(
    examples: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageIdentifier:
    """Train on all rows with a non-null language label. Duplicate rows each count, and null text is treated as empty.

    The model is sent to every task, so more than ``max_languages`` distinct labels raises ``DataCheckError``.
    That usually means the wrong label column was passed.
    """
    texts = examples.select(
        col(language_column).cast("string").alias("label"),
        col(text_column).alias("text"),
    )
    with scratch_scope():
        word_counts = materialise(
            count_words(texts.filter(col("label").isNotNull()), letters_only)
        )
        label_counts = (
            word_counts.filter(col("word") == "")
            .orderBy("label")
            .take(max_languages + 1)
        )
        if len(label_counts) > max_languages:
            raise DataCheckError(
                f"{language_column} names more than max_languages={max_languages} languages"
            )
        languages = tuple(row.label for row in label_counts)
        log_weights = fit_piece_weights(word_counts, languages, vocabulary, iterations)
    doc_counts = np.array([row.n for row in label_counts], float)
    return LanguageIdentifier(
        vocabulary, languages, np.log(doc_counts / doc_counts.sum()), log_weights
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle.

    Texts are never truncated. Null texts and texts without letters get ``und`` and 0, as does every text
    if the model has no languages. Ties go to the language whose name sorts first.
    """
    return with_struct_fields(docs, identifier.predict(text_column))
