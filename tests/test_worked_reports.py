"""Tests that check reports against hand-calculated results on small tables."""

from datetime import UTC, date, datetime, timedelta

import pytest

from ebbline.plans import diagnostics, labels, score_reports
from ebbline.streaming import spells
from tests.support import write_table

# (customer_key, score, outcome)
SCORES = [
    (1, 1.0, True),
    (2, 0.75, False),
    (3, 0.5, True),
    (4, 0.5, True),
    (5, 0.25, False),
]
INVALID_SCORES = [(6, 46.0, True), (7, 0.5, None)]
START_DATE = date(2018, 12, 27)
# Activity dates as day offsets from START_DATE. A 91-day gap counts as churn; a 90-day gap does not.
DAY_OFFSETS_BY_CUSTOMER = {
    1: [0],
    2: [0, 90, 90, 181],
    3: [10, 100, 150, 200],
    4: [109],
    5: [110],
}


def day(offset):
    return START_DATE + timedelta(days=offset)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    scored_at = datetime(2019, 1, 1, tzinfo=UTC)
    score_rows = [
        {
            "score_id": key,
            "customer_key": key,
            "model": "gb",
            "scored_at": scored_at,
            "score": score,
            "outcome": outcome,
        }
        for key, score, outcome in SCORES + INVALID_SCORES
    ]
    activity_rows = [
        {"customer_key": key, "transaction_date": day(offset), "gender": "F"}
        for key in DAY_OFFSETS_BY_CUSTOMER
        for offset in DAY_OFFSETS_BY_CUSTOMER[key]
    ]
    write_table(data_dir, "score_log", score_rows)
    write_table(
        data_dir,
        "activity",
        [
            row | {"row_id": row_id, "deposit_nb": 2}
            for row_id, row in enumerate(activity_rows)
        ],
    )
    return data_dir


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_tied_scores_share_one_precision_recall_point(spark, folder):
    curve_df = (
        score_reports.precision_recall_curve(spark, folder)
        .filter("curve = 'churn'")
        .drop("model", "curve")
    )
    expected_points = (
        (1, 1, 1, 0, 1, 1 / 3),
        (2, 0.75, 1, 1, 0.5, 1 / 3),
        (3, 0.5, 3, 1, 0.75, 1),
        (4, 0.25, 3, 2, 0.6, 1),
    )
    assert_rows(curve_df, *expected_points)
    avg_precision_df = score_reports.average_precision(spark, folder).drop("model")
    micro_avg = (1 + 2 / 3 + 2 * 4 / 7 + 5 / 9) / 5
    assert_rows(
        avg_precision_df,
        ("churn", 5, 3, (1 + 2 * 0.75) / 3),
        ("micro", 10, 5, micro_avg),
        ("stay", 5, 2, (1 + 0.5) / 2),
    )


def test_score_equal_to_sweep_threshold_is_not_flagged(spark, folder):
    sweep_df = (
        score_reports.threshold_sweep(spark, folder)
        .filter("threshold_pct IN (49, 50, 100)")
        .drop("model")
    )
    assert_rows(
        sweep_df,
        (49, 3, 1, 0, 1, 0.8, 1, 0.5),
        (50, 1, 1, 2, 1, 0.4, 1 / 3, 0.5),
        (100, 0, 0, 3, 2, 0.4, 0, 0),
    )


def test_campaign_threshold_is_inclusive(spark, folder):
    assert_rows(
        score_reports.campaign_threshold(spark, folder), ("gb", 0.5, 4, 1, 0.5, 0.75)
    )


def test_activity_by_correctness_uses_rows_before_cutoff(spark, folder):
    assert_rows(
        diagnostics.activity_by_correctness(spark, folder),
        (False, 3, 1, 8 / 3, 3, 4),
        (True, 2, 1, 1, 1, 1),
    )


def test_snapshot_features_use_only_rows_before_cutoff(spark, folder):
    snapshots_df = labels.rolling_cutoff_snapshots(spark, folder)
    assert min(row.cutoff for row in snapshots_df.collect()) == date(2019, 1, 27)
    # Day 90 is a cutoff date, so its rows mark the customer as returning but are excluded from the features.
    assert_rows(
        snapshots_df.filter("cutoff = '2019-03-27'").drop("cutoff"),
        (1, 1, 2, None, None, False, True),
        (2, 1, 2, None, None, False, False),
        (3, 1, 2, None, None, False, False),
    )
    assert_rows(
        snapshots_df.filter("cutoff = '2019-06-27' AND customer_key <= 3").drop(
            "cutoff"
        ),
        (1, 1, 2, None, None, True, True),
        (2, 4, 8, 181 / 3, 181 / 3, False, True),
        (3, 3, 6, 70, 70, False, False),
    )


def test_spell_ends_when_inactivity_exceeds_90_days(spark, folder):
    assert sorted(spells.stream_churn_spells(spark, folder).collect()) == [
        (1, day(0), day(0), 1, None, True),
        (2, day(0), day(90), 3, day(181), True),
        (2, day(181), day(181), 1, None, False),
        (3, day(10), day(200), 4, None, False),
        (4, day(109), day(109), 1, None, True),
        (5, day(110), day(110), 1, None, False),
    ]


def test_survival_curve_censors_active_customers_at_end_of_history(spark, folder):
    curve_df = diagnostics.customer_survival(spark, folder).drop(
        "category", "level_name"
    )
    assert_rows(
        curve_df, (90, 5, 0, 1), (91, 4, 2, 0.5), (181, 2, 1, 0.25), (190, 1, 0, 0.25)
    )
