"""Test data builders and assertion helpers shared across test modules."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.schema import ACTIVITY_SCHEMA
from ebbline.session import create_small_df
from ebbline.sources.tables import TABLE_SCHEMAS

HEADER = (
    "customer_key;transaction_date;regsitration_date;date_of_birth;gender;acquisition_channel_id;"
    "customer_segmentation;bet_nb;bet_amount;deposit_nb;_1"
)
POOLED_ACCOUNT = 7
SYNTHETIC_FEATURES = ("signal", "noise", "coin", "constant", "skewed")


def make_arrow_table(rows, schema):
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_activity_df(spark, rows):
    """Build an activity DataFrame, assigning default row IDs in input order."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        make_arrow_table(rows_with_ids, ACTIVITY_SCHEMA), ACTIVITY_SCHEMA
    )


def write_table(data_dir, name, rows, part="part-0"):
    """Write rows as one Parquet part file of the named table in ``data_dir``."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]), table_dir / f"{part}.parquet"
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.from_arrow(pq.read_table(path)).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _is_close(got[name], wanted[name])
        }
        assert not mismatches, f"{mismatches} in {got}"


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def collect_by_key(df, key="customer_key"):
    """Collect a small DataFrame into a dictionary of rows indexed by ``key``, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_all_files(folder):
    """Recursively read every file under ``folder`` into a mapping from path to bytes."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def auc(labels, scores):
    """Compute ROC AUC, the probability that a random positive scores above a random negative."""
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def inactivity_auc(predictions, data_dir, table):
    """Compute ROC AUC with over 90 days of inactivity as the label. Requires one prediction per customer in ``table``."""
    labels = run_sql(
        data_dir,
        f"""SELECT customer_key, max(max(transaction_date)) OVER () - max(transaction_date) > 90 AS is_idle
            FROM {table} WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_key""",
    ).to_pandas()
    joined = labels.merge(predictions, validate="1:1")
    assert len(joined) == len(labels) == len(predictions) and joined.is_churner.equals(
        joined.p_churn > 0.46
    )
    return auc(joined.is_idle, joined.p_churn)


def make_synthetic_customers(count):
    """Generate customer keys, features and churn labels. A high signal means churn, with 10% label noise."""
    rng = np.random.default_rng(11)
    signal, noise, coin, skewed, label_noise = rng.random((5, count))
    features = np.column_stack([signal, noise, coin > 0.7, np.zeros(count), skewed**4])
    return np.arange(count) - 5, features, (signal > 0.6) != (label_noise < 0.1)


def make_synthetic_df(spark, count):
    """Build a feature matrix DataFrame from ``make_synthetic_customers``."""
    rows = zip(
        *(column.tolist() for column in make_synthetic_customers(count)), strict=True
    )
    return create_small_df(
        spark, rows, "customer_key bigint, features array<double>, has_churned boolean"
    )


def make_dirty_activity(seed, n_rows, customers):
    """Generate activity with every known data quality issue, skewed so one pooled account has a third of the rows."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else value

    rows = []
    for _ in range(n_rows):
        key = POOLED_ACCOUNT if rng.random() < 1 / 3 else rng.choice(customers)
        last_day = date(2019, 9, 27) - timedelta(
            days=key * 37 % 400 * (key != POOLED_ACCOUNT)
        )
        row = {
            "customer_key": maybe_corrupt(key, key, -1, 0),
            "transaction_date": maybe_corrupt(
                last_day - timedelta(days=rng.randrange(420)), date(2019, 6, 27)
            ),
            "registration_date": maybe_corrupt(
                date(2017, 1, 1) + timedelta(days=key % 500), date(2020, 1, 1)
            ),
            "date_of_birth": maybe_corrupt(
                1950 + key % 50, 0, 1, 1900, 9999, 10_000, -5
            ),
            "gender": maybe_corrupt("FM"[key % 2], "", " M", "gender_other"),
            "acquisition_channel_id": maybe_corrupt(
                str(key % 13 if key % 2 else 12), "012", "12.0"
            ),
            "segment": maybe_corrupt(
                f"seg_{key % 3}", "ség", "ség", "Ｆ", "\U0001f600", "a'b`.c"
            ),
            "bet_nb": maybe_corrupt(rng.randrange(30), -3),
            "bet_amount": maybe_corrupt(
                rng.lognormvariate(2, 1.5), math.nan, math.inf, 0.0, -0.0, -4.5
            ),
            "deposit_nb": maybe_corrupt(rng.randrange(4)) if key % 11 else None,
            "net_revenue": maybe_corrupt(rng.gauss(0, 30), math.nan, -math.inf),
        }
        rows += [row] * (2 if rng.random() < 0.03 else 1)
    return [
        {"row_id": row_id, **row}
        for row_id, row in zip(rng.sample(range(-99, 10**12), len(rows)), rows)
    ]


def make_dirty_feed(seed, activity, n_messages):
    """Generate feed messages with inserts, updates, tied timestamps and exact duplicates."""
    rng = random.Random(seed)
    rows = make_dirty_activity(seed, n_messages, range(380, 440))
    row_ids = [
        row["row_id"]
        for row in rng.sample(activity, n_messages // 3) + rows[: n_messages // 3]
    ]
    messages = [
        {
            **row,
            "message_id": message_id,
            "delivered_at": datetime(2019, 10, rng.randint(1, 4), tzinfo=UTC),
            "row_id": rng.choice(row_ids),
        }
        for message_id, row in enumerate(rows)
    ]
    messages += rng.choices(messages, k=n_messages // 5)
    return rng.sample(messages, len(messages))


def make_dirty_score_log(seed, n_rows, customers):
    """Generate a score log with ties, all boundary values, invalid values and models with single-class outcomes."""
    rng = random.Random(seed)
    edge_case_scores = [
        None,
        math.nan,
        -1.0,
        46.0,
        0.0,
        0.2,
        0.46,
        0.5,
        1.0,
        0.07,
        0.29,
        0.58,
        1e-20,
        2e-20,
    ]
    rows = []
    for score_id in range(n_rows):
        model = rng.choice(
            ["gb"] * 6
            + ["rf", "etf"] * 3
            + ["GB", "no_leavers", "no_stayers", "constant"]
        )
        score = rng.choice(edge_case_scores) if rng.random() < 0.3 else rng.random()
        outcome = {"no_leavers": False, "no_stayers": True}.get(
            model, rng.choice([True, False] * 9 + [None])
        )
        rows.append(
            {
                "score_id": score_id,
                "customer_key": rng.choice(customers),
                "model": model,
                "scored_at": datetime(2019, 1, 1, tzinfo=UTC)
                + timedelta(hours=rng.randrange(-3, 50)),
                "score": 0.3 if model == "constant" else score,
                "outcome": outcome,
            }
        )
    return rows


def make_corrupt_files():
    """Return synthetic, deliberately corrupted export files, each as a list of lines."""
    valid_line = "1;2019-01-02;02/01/2018;1980;M;12;seg_1;3;10.5;1;-2"
    return [
        [
            HEADER,
            valid_line,
            valid_line,
            "",
            "   ",
            HEADER,
            '2.0; 31/01/2019 ;NA;1980.0;" f ";12.0;"a;""b""";-0;007.50;nan;NULL',
            '3;2020-02-29;;;"";.0;NaN;;;;',
            valid_line + ";extra",
            valid_line[:20],
            valid_line.replace("seg_1", 'se"g'),
            valid_line.replace("seg_1", '"seg'),
            valid_line.replace("seg_1", '"seg"x'),
            valid_line.replace("2019-01-02", "2019-02-30"),
            valid_line.replace("2019-01-02", "2019-1-2"),
            valid_line.replace("2019-01-02", "0000-01-01"),
            valid_line.replace("2019-01-02", "NULL"),
            valid_line.replace("10.5", "12,50"),
            valid_line.replace("10.5", "1e5"),
            valid_line.replace("10.5", "\t10.5"),
            valid_line.replace(";3;", ";3.5;"),
            valid_line.replace(";3;", ";+3;"),
            valid_line.replace(";3;", ";٣;"),
            valid_line.replace("1980", "2147483648"),
            "9223372036854775807" + valid_line[1:],
            "9223372036854775808" + valid_line[1:],
            valid_line[1:],
        ],
        [HEADER],
        [HEADER.replace(";deposit_nb", ""), valid_line[:-3], valid_line],
        [
            ";".join(reversed(HEADER.split(";"))),
            ";".join(reversed(valid_line.split(";"))),
        ],
        [f'{HEADER};"remark";gender', f'{valid_line};"{'long; ""text"" ' * 5000}";X'],
        ['"' + HEADER, valid_line],
    ]
