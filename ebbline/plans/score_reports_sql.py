"""DuckDB reference queries for the score reports, run against views named after the input tables."""

VALID_SCORES = "(FROM score_log WHERE score BETWEEN 0 AND 1)"
LABELLED_SCORES = "(FROM score_log WHERE score BETWEEN 0 AND 1 AND outcome IS NOT NULL)"
IS_LATEST = "row_number() OVER (PARTITION BY customer_key, model ORDER BY scored_at DESC, score_id DESC) = 1"

CONFUSION_COUNTS = """
    count(*) FILTER (outcome AND predicted) AS tp, count(*) FILTER (NOT outcome AND predicted) AS fp,
    count(*) FILTER (outcome AND NOT predicted) AS fn, count(*) FILTER (NOT outcome AND NOT predicted) AS tn
"""
CAMPAIGN_RATES = "tp / nullif(tp + fn, 0) AS churners_reached, fp / nullif(fp + tn, 0) AS stayers_contacted"

DELIVERED_PREDICTIONS = f"""
SELECT customer_key, score > 0.46::DOUBLE AS is_churner FROM {VALID_SCORES} WHERE model = 'gb' QUALIFY {IS_LATEST}
"""

SOFT_VOTE = f"""
SELECT customer_key, max(score) FILTER (model = 'gb') AS p_gb, max(score) FILTER (model = 'rf') AS p_rf,
    max(score) FILTER (model = 'etf') AS p_etf, (p_gb + p_rf + p_etf) / 3 AS p_vote, p_vote > 0.5 AS is_churner
FROM (FROM {VALID_SCORES} QUALIFY {IS_LATEST}) GROUP BY customer_key HAVING p_vote IS NOT NULL
"""

THRESHOLD_SWEEP = f"""
SELECT model, threshold_pct::INT AS threshold_pct, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy,
    {CAMPAIGN_RATES}
FROM (
    SELECT *, score > threshold_pct / 100 AS predicted
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM {LABELLED_SCORES})
)
GROUP BY model, threshold_pct
"""

MODEL_ACCURACY = f"""
SELECT model, threshold_pct, tp + fp + fn + tn AS n_rows, tp + tn AS n_correct, accuracy
FROM ({THRESHOLD_SWEEP}) WHERE threshold_pct IN (46, 50)
"""

CONFUSION_MATRIX = f"""
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY model, threshold_pct, outcome), 0) AS class_share
FROM (
    SELECT model, threshold_pct, unnest([true, false, true, false]) AS outcome,
        unnest([true, true, false, false]) AS predicted, unnest([tp, fp, fn, tn]) AS n_rows
    FROM ({THRESHOLD_SWEEP}) WHERE threshold_pct IN (46, 50)
)
"""

MODEL_LOG_LOSS = f"""
SELECT model, count(*) AS n_rows, avg(-ln(greatest(if(outcome, score, 1 - score), 1e-15))) AS log_loss
FROM {LABELLED_SCORES} GROUP BY model
"""

_RANKED_CASE_CTES = f"""
cases AS (
    SELECT model, unnest(['churn', 'micro']) AS curve, score AS value, outcome AS positive FROM {LABELLED_SCORES}
    UNION ALL
    SELECT model, unnest(['stay', 'micro']), 1 - score, NOT outcome FROM {LABELLED_SCORES}
),
ranked AS (
    SELECT *, dense_rank() OVER downward AS point_no,
        count(*) FILTER (positive) OVER downward AS tp, count(*) FILTER (NOT positive) OVER downward AS fp,
        count(*) FILTER (positive) OVER whole AS positives, count(*) FILTER (NOT positive) OVER whole AS negatives
    FROM cases WINDOW whole AS (PARTITION BY model, curve), downward AS (whole ORDER BY value DESC)
)
"""

PRECISION_RECALL_CURVE = f"""
WITH {_RANKED_CASE_CTES}
SELECT DISTINCT model, curve, point_no, value AS cut_score, tp, fp, tp / (tp + fp) AS precision_at_cut,
    tp / nullif(positives, 0) AS recall_at_cut
FROM ranked
"""

AVERAGE_PRECISION = f"""
WITH {_RANKED_CASE_CTES}
SELECT model, curve, count(*) AS n_cases, max(positives) AS n_positive,
    avg(tp / (tp + fp)) FILTER (positive) AS average_precision
FROM ranked GROUP BY model, curve
"""

CAMPAIGN_THRESHOLD = f"""
WITH {_RANKED_CASE_CTES}
SELECT model, value AS cut_score, tp + fp AS contacted, tp / positives AS churners_reached,
    fp / nullif(negatives, 0) AS stayers_contacted, tp / (tp + fp) AS hit_rate
FROM ranked WHERE curve = 'churn' AND positives > 0 AND 100 * tp >= 89 * positives
QUALIFY row_number() OVER (PARTITION BY model ORDER BY value DESC) = 1
"""

MODEL_AUC = f"""
SELECT model, count(*) FILTER (outcome) AS churners, count(*) FILTER (NOT outcome) AS stayers,
    (sum(mean_rank) FILTER (outcome) - churners * (churners + 1) / 2) / nullif(churners * stayers, 0) AS auc
FROM (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM {LABELLED_SCORES} WINDOW upward AS (PARTITION BY model ORDER BY score)
)
GROUP BY model
"""

SCORE_CALIBRATION = f"""
SELECT model, least(floor(score * 10), 9)::INT AS bin_no, count(*) AS n_rows, avg(score) AS mean_score,
    avg(outcome::INT) AS churn_rate
FROM {LABELLED_SCORES} GROUP BY model, bin_no
"""

SCORE_HISTOGRAM = f"""
SELECT model, bin_no::INT AS bin_no, count(*) FILTER (least(floor(score * 50), 49) = bin_no) AS n_rows,
    50 * n_rows / count(*) AS density
FROM (SELECT *, unnest(range(50)) AS bin_no FROM {VALID_SCORES}) GROUP BY model, bin_no
"""

SCORE_DENSITY = f"""
WITH bandwidths AS (
    SELECT model, stddev_samp(score) * pow(count(*), -0.2) AS bandwidth
    FROM {VALID_SCORES} GROUP BY model HAVING count(DISTINCT score) > 1
),
densities AS (
    SELECT model, grid_pct::INT AS grid_pct, bandwidth,
        avg(exp(-pow((grid_pct / 100 - score) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(101)) AS grid_pct FROM {VALID_SCORES}) JOIN bandwidths USING (model)
    GROUP BY model, grid_pct, bandwidth
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM densities
"""

SCORES_BY_OUTCOME = f"""
SELECT model, outcome, count(*) AS n_rows, avg((score > 0.5)::INT) AS predicted_share, avg(score) AS mean_score,
    min(score) AS min_score, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50,
    quantile_cont(score, 0.75) AS q75, max(score) AS max_score
FROM {LABELLED_SCORES} GROUP BY model, outcome
"""
