"""Small synthetic corpora and readers for the supplied test corpus."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ebbline.session import create_small_df

LONG_TEXT = " ".join(f"w{n * n % 7919}x{n % 13}" for n in range(60_000))
# Covers nulls in each column, empty, blank and very long texts, duplicate rows, and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b"),
    (4, "One"),
    (4, "One"),
    (5, "Ünïcode İ ΟΔΟΣ 😀 漢字かな é \x00 end"),
    (5, "the same id with other words in it"),
    (None, "a text that has no id at all"),
    (-6, LONG_TEXT),
    (2**62, "a" * 3000),
    (7, "12 + 34 = 46 !"),
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "lang_pred",
    "label",
    "word",
    "words",
    "n",
    "key",
    "hash",
    "digest",
    "class_id",
    "shard",
    "slot",
    "count",
    "offset",
    "sequence_id",
    "fingerprint",
    "n_tokens",
    "item_id",
    "toxic",
    "rows",
    "a.b c",
)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with a null ``lang`` and all conflicting columns."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.withColumn("lang", lit(None).cast("string")))


def random_words(
    seed, count, syllables=("ba", "do", "fi", "ku", "le", "mo", "ni", "ra", "su", "te")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, preserving nulls and duplicates."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def read_input_table(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas()


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.from_arrow(
                pq.read_table(Path(data_dir, f"{name}.parquet"))
            ).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
