"""Training data pipeline: filter, deduplicate, decontaminate and pack raw documents.

Each stage consumes the previous stage's output. All stages except the last only drop rows and preserve the input
schema. Null text is treated as empty, and empty input produces empty output. Extra columns pass through the
filters unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.llm import jobs, toxicity
from ebbline.llm.decontamination import drop_contaminated
from ebbline.llm.near_duplicates import drop_near_duplicates
from ebbline.llm.packing import pack_pieces
from ebbline.sources.scratch import materialise_result

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop documents scoring 0.7 or higher.

    Nothing is dropped if no document is labelled toxic. Duplicate rows are either all kept or all dropped.
    """
    classifier = jobs.train_toxicity_classifier(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") < toxicity.TOXICITY_THRESHOLD)


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents, and drop texts with no letters or a top score below 0.5.

    If no document has a language label, only texts with no letters are dropped. Duplicate rows are either all kept
    or all dropped.
    """
    identifier = jobs.train_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identifier.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates: the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 4096 tokens."""
    return pack_pieces(jobs.tokenise_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified_language),
    ("near_duplicates", drop_near_duplicate_docs),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes Parquet to the shared directory. An intermediate result is deleted once the next stage has
    written its output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return jobs.read_corpus_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialise_result(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
