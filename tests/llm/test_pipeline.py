from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from ebbline.session import create_small_df
from ebbline.sources.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    with_conflicting_columns,
)

ITEM = " ".join(random_words(0, 20))
SYLLABLES = {
    "soft": ("ba", "do", "fi", "ku", "le", "mo"),
    "hard": ("grz", "szcz", "wy", "prz", "cki", "dz"),
}
CLEAN = range(100, 400)
TOXIC = range(400, 440)
NO_LETTERS = [440]
COPIES = [441, 442]
LEAKED = [443]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus in two synthetic languages, with a synthetic toxic term and a test case for each filter."""
    languages = {n: "soft" if n % 2 else "hard" for n in range(100, 445)}
    texts = {
        n: " ".join(random_words(n, 120, SYLLABLES[language]))
        for n, language in languages.items()
    }
    # Document 444 is a near-duplicate of a toxic one. It is kept because the toxicity filter runs before deduplication.
    texts[444] = texts[400]
    texts |= {
        440: "1 + 1 = 2",
        441: texts[101],
        442: f"{texts[102]} more",
        443: f"{texts[443]} {ITEM}",
    }
    texts |= {n: f"{texts[n]} zork zorks zorked" for n in TOXIC}
    tables = {
        "documents": (
            [(n, text, languages[n]) for n, text in texts.items()],
            "doc_id long, text string, lang string",
        ),
        "labels": (
            [(n, int(n in TOXIC)) for n in texts if n % 4],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        create_small_df(spark, *table).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, corpus_dir, odd_docs):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).unionByName(odd_docs)
    columns = docs.columns
    ids = Counter([*range(100, 445), *(doc_id for doc_id, _ in EDGE_CASE_ROWS)])
    dropped_by_stage = [TOXIC, [*NO_LETTERS, 1, 2, 3, 7], [*COPIES, 4], LEAKED]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        docs, ids = materialise(stage(spark, docs, corpus_dir)), ids - Counter(
            dropped_ids
        )
        assert (
            docs.columns == columns
            and Counter(row.doc_id for row in docs.select("doc_id").collect()) == ids
        ), name
    packed = corpus_pipeline.pack_documents(spark, docs, corpus_dir)
    assert Counter(row.doc_id for row in packed.where("piece = 0").collect()) == ids


def test_pipeline_packs_only_clean_documents(spark, corpus_dir):
    packed = corpus_pipeline.run(spark, corpus_dir).toPandas()
    assert sorted(packed.doc_id) == [*CLEAN, 444]
    assert packed.groupby("sequence_id").length.sum().max() <= 4096 and packed.ids.map(
        len
    ).equals(4 * packed.length)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, corpus_dir, no_docs, name, stage):
    assert stage(spark, no_docs, corpus_dir).collect() == []


def test_all_stages_tolerate_invalid_utf8(spark, corpus_dir):
    invalid_utf8 = concat(
        lit("corrupted on purpose: "), unhex(lit("FFC3")).cast("string")
    )
    docs = documents(spark, [(1, "")]).withColumns(
        {"text": invalid_utf8, "lang": lit("soft")}
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, corpus_dir))
    assert [(row.doc_id, row.piece) for row in docs.collect()] == [(1, 0)]
