"""Compare approximate aggregates with exact results, using rank error for quantiles."""

import numpy as np
import pandas as pd
import pytest

from ebbline.plans import estimates, features_sql, labels_sql, score_reports_sql
from ebbline.schema import NUMERIC_FEATURES
from tests.support import collect_by_key, run_sql


def assert_near_quantile(estimate, values, quantile, relative_error, slack=1):
    values = np.asarray(values, float)
    differs = ~np.isclose(values, estimate, rtol=1e-9, atol=0)
    assert not differs.all() or values.min() < estimate < values.max()
    assert (differs & (values < estimate)).sum() <= (quantile + relative_error) * len(
        values
    ) + slack
    assert (differs & (values > estimate)).sum() <= (
        1 - quantile + relative_error
    ) * len(values) + slack


@pytest.fixture(params=["messy_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_imputation_medians(spark, data_dir):
    exact = run_sql(data_dir, features_sql.CHURN_OVERVIEW).to_pandas()
    medians = collect_by_key(
        estimates.approx_imputation_medians(spark, data_dir), "feature"
    )
    assert set(medians) == set(NUMERIC_FEATURES)
    for feature, row in medians.items():
        assert row.n_values == exact[feature].count()
        assert_near_quantile(row.fill_value, exact[feature].dropna(), 0.5, 0.001)


def test_bin_edges(spark, data_dir):
    exact = run_sql(data_dir, features_sql.FILLED_FEATURES).to_pandas()
    edges = estimates.approx_bin_edges(spark, data_dir).collect()
    assert len(edges) == 14 * 11
    for row in edges:
        assert row.customers == len(exact)
        assert_near_quantile(row.edge, exact[row.feature], row.edge_no / 12, 0.001)


def test_median_stakes(spark, folder):
    activity_pdf = run_sql(
        folder, f"SELECT customer_key, bet_amount FROM {labels_sql.TRAINING_ROWS}"
    ).to_pandas()
    medians = collect_by_key(estimates.approx_median_stake(spark, folder))
    assert set(medians) == set(activity_pdf.customer_key)
    for key, stakes in activity_pdf.groupby("customer_key").bet_amount:
        finite_stakes = stakes[np.isfinite(stakes)]
        assert medians[key].n_values == len(finite_stakes)
        if len(finite_stakes):
            assert_near_quantile(
                medians[key].median_bet_amount, finite_stakes, 0.5, 0.01, slack=0
            )
        else:
            assert medians[key].median_bet_amount is None


def test_active_customers(spark, folder):
    activity_pdf = run_sql(
        folder, f"SELECT customer_key, transaction_date FROM {labels_sql.VALID_ROWS}"
    ).to_pandas()
    months = pd.to_datetime(activity_pdf.transaction_date).dt.to_period("M")
    estimated = estimates.approx_active_customers(spark, folder).collect()
    assert len(estimated) == months.nunique()
    for row in estimated:
        month = pd.Period(row.month_start, "M")
        assert (row.month_start.day, row.n_rows) == (1, (months == month).sum())
        for estimate, start_month in (
            (row.active_customers, month),
            (row.active_3_months, month - 2),
        ):
            exact = activity_pdf.customer_key[
                months.between(start_month, month)
            ].nunique()
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_precision_recall(spark, folder):
    score_log = run_sql(folder, f"FROM {score_reports_sql.LABELLED_SCORES}").to_pandas()
    curves = (
        estimates.approx_precision_recall(spark, folder)
        .toPandas()
        .sort_values("recall_pct")
    )
    assert set(curves.model) == set(score_log.model[score_log.outcome])
    for model, curve in curves.groupby("model"):
        scores = score_log[score_log.model == model]
        assert (
            list(curve.recall_pct) == list(range(1, 101))
            and curve.cut_score.is_monotonic_decreasing
        )
        for point in curve.itertuples():
            assert point.n_positive == scores.outcome.sum()
            assert_near_quantile(
                point.cut_score,
                scores.score[scores.outcome],
                1 - point.recall_pct / 100,
                0.005,
            )
            assert point.precision_at_cut == pytest.approx(
                scores.outcome[scores.score >= point.cut_score].mean()
            )
