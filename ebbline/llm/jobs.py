"""Corpus jobs over a directory of Parquet tables, with the settings used in production.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Jobs that train a model hold out documents where ``crc32(doc_id) % n_folds == 1``, so
the model can be evaluated on unseen data. ``tokenizer_dir`` defaults to the directory in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from ebbline.llm.decontamination import find_contamination
from ebbline.llm.frames import text_or_empty
from ebbline.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from ebbline.llm.lattice import read_vocabulary
from ebbline.llm.likelihood import fit_language_model, score_likelihood
from ebbline.llm.near_duplicates import cluster_near_duplicates
from ebbline.llm.packing import SequenceCapacity, pack_pieces
from ebbline.llm.sharding import build_uniform_layout, assign_shards, shard_for_key
from ebbline.llm.text import resolve_tokenizer_path
from ebbline.llm.tokenising import tokenise_into_pieces
from ebbline.llm.toxicity import (
    ToxicityClassifier,
    fit_toxicity_from_labels,
    score_toxicity,
)
from ebbline.llm.warc import archived_pages, read_warc, write_warc
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER, END_ID = "word_bpe_49k.json", 1
CLASSIFIER_FOLDS, LIKELIHOOD_FOLDS = 3, 5
DEFAULT_NUM_SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1).alias("held_out")
    )


def train_language_identifier(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageIdentifier:
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return fit_language_identifier(docs.filter(~held_out(CLASSIFIER_FOLDS)), vocabulary)


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    return fit_toxicity_from_labels(
        *(df.filter(~held_out(CLASSIFIER_FOLDS)) for df in (docs, labels))
    )


def tokenise_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces that fit a sequence, and add a CRC-32 of each piece's token ids."""
    pieces = tokenise_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SequenceCapacity().longest_piece,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back with verification, and return the record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir)
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(read_warc(spark, archive_dir, payloads=False)).drop("url")


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and the probability of that prediction."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_identifier(docs, tokenizer_dir)
    )
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is at least 0.7."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_toxicity(
        docs,
        train_toxicity_classifier(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword model and the word-count baseline."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out(LIKELIHOOD_FOLDS), "text"
    )
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return score_likelihood(
        docs, fit_language_model(docs.filter(~col("held_out")), vocabulary)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and add a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get if one more were added.

    ``size`` is the text's byte length plus 8 for the id. ``law`` records the sharding strategy: by key only.
    """
    text = text_or_empty("text")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        col("doc_id"), build_uniform_layout(shards + 1)
    ).alias("grown_shard")
    return assign_shards(manifest, build_uniform_layout(shards)).select(
        *manifest.columns, "shard", "slot", shard_after_resize
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenise_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )
