import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.llm import jobs, toxicity
from ebbline.llm.positive_unlabelled import SparseRows, non_negative_risk
from ebbline.llm.toxicity import (
    SampleBounds,
    fit_toxicity,
    fit_toxicity_from_labels,
    score_toxicity,
)
from ebbline.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    collect_sorted_rows,
    read_input_table,
)
from tests.support import auc


def text(seed, toxic, n_words=60):
    """Generate random text, appending a synthetic toxic term with varying suffixes if ``toxic`` is set."""
    return " ".join(
        random_words(seed, n_words)
        + [f"Zork{suffix}!" for suffix in random_words(-seed, 3 * toxic)]
    )


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        len(matrix), rows, columns, np.array(matrix, float)[rows, columns]
    )


@pytest.mark.parametrize("prior, clamped", [(0.1, False), (0.9, True)])
def test_non_negative_risk_value_and_gradient(prior, clamped):
    positives = [[1, 0], [1, 1]]
    unlabelled = [[1, 0], [0, 1], [0, 0], [0, 0]]
    weights = np.array([6.0, 2.0])
    positive_mean, unlabelled_mean = (
        (1 / (1 + np.exp(5 - np.dot(rows, weights)))).mean()
        for rows in (positives, unlabelled)
    )

    def compute_risk(coefficients):
        return non_negative_risk(
            coefficients, to_sparse_rows(positives), to_sparse_rows(unlabelled), prior
        )

    assert (unlabelled_mean < prior * positive_mean) == clamped
    assert compute_risk(weights)[0] == pytest.approx(
        prior * (1 - positive_mean) + max(0, unlabelled_mean - prior * positive_mean)
    )
    numerical_gradient = [
        (compute_risk(weights + step)[0] - compute_risk(weights - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(2)
    ]
    np.testing.assert_allclose(compute_risk(weights)[1], numerical_gradient, atol=1e-8)


def test_pu_learning_on_bounded_sample_detects_unlabelled_toxic_texts(
    spark, odd_docs, no_docs, monkeypatch
):
    sample_sizes = []
    fit_weights = toxicity.fit_weights

    def record_sizes_and_fit(positives, unlabelled, *args):
        sample_sizes.append((positives.n_rows, unlabelled.n_rows))
        return fit_weights(positives, unlabelled, *args)

    monkeypatch.setattr(toxicity, "fit_weights", record_sizes_and_fit)
    corpus = documents(
        spark,
        [(n, text(n, n % 10 == 0)) for n in range(100, 700)]
        + [(99, text(99, False))] * 300,
    )
    positive_docs = documents(spark, [(n, text(n, True)) for n in range(1000, 1050)])
    classifier = fit_toxicity(
        positive_docs,
        corpus.union(odd_docs),
        0.1,
        SampleBounds(positives=40, unlabelled=400),
    )
    assert sample_sizes == [(40, 400)]

    toxic_suffix_doc = documents(
        spark, [(800, text(1, False, 5000) + " " + text(2, 7))]
    )
    scored = (
        score_toxicity(corpus.union(odd_docs).union(toxic_suffix_doc), classifier)
        .drop("text")
        .collect()
    )
    assert len(scored) == 901 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.key == "theirs" for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {
        *range(100, 700, 10),
        800,
    }
    assert score_toxicity(no_docs, classifier).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0), (None, 1), (1, None), (77, 1)], [(1, 1), (4, 1), (4, 0), (4, 1)]],
)
def test_uninformative_labels_produce_no_positive_predictions(spark, odd_docs, labels):
    classifier = fit_toxicity_from_labels(
        odd_docs, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    scored = collect_sorted_rows(
        score_toxicity(odd_docs, classifier), "score", "predicted"
    )
    assert scored == [(pytest.approx(0.0067, abs=1e-4), 0)] * len(EDGE_CASE_ROWS)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = jobs.toxicity_scores(spark, data_dir).toPandas()
    labelled = scores.merge(read_input_table(data_dir, "labels"))
    holdout = labelled[labelled.held_out]
    assert len(scores) == 1000 and scores.predicted.eq(scores.score >= 0.7).all()
    assert (
        auc(holdout.toxic, holdout.score) > 0.9
        and (holdout.predicted == holdout.toxic).mean() > 0.95
    )

    flipped = labelled.assign(toxic=labelled.toxic ^ labelled.held_out)[
        ["doc_id", "toxic"]
    ].astype("int64")
    pq.write_table(pa.Table.from_pandas(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pandas(read_input_table(data_dir)[["doc_id", "text"]]),
        tmp_path / "documents.parquet",
    )
    assert jobs.toxicity_scores(spark, str(tmp_path)).toPandas().equals(scores)
