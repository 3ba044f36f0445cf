"""DuckDB reference queries for the diagnostic jobs, run against views named after the tables."""

from ebbline.plans.features_sql import FEATURE_CTES, NUMERIC_COLUMNS
from ebbline.plans.labels_sql import CHURN_LABELS, TRAINING_ROWS, VALID_ROWS
from ebbline.plans.score_reports_sql import (
    CAMPAIGN_RATES,
    CONFUSION_COUNTS,
    IS_LATEST,
    LABELLED_SCORES,
)

_SCORED_CTES = f"""
{FEATURE_CTES},
latest AS (SELECT customer_key, outcome, score FROM {LABELLED_SCORES} WHERE model = 'gb' QUALIFY {IS_LATEST})
"""

ERROR_TABLE = f"""
WITH {_SCORED_CTES}
SELECT customer_key, outcome, score, score > 0.5 AS predicted, predicted = outcome AS correct, one_hot,
    {NUMERIC_COLUMNS}
FROM latest JOIN matrix USING (customer_key)
"""

CONFIDENT_MISSES = f"""
WITH {_SCORED_CTES}
SELECT customer_key, score, row_number() OVER (ORDER BY score, customer_key) <= 5 AS is_top_five, {NUMERIC_COLUMNS}
FROM latest JOIN matrix USING (customer_key) WHERE outcome AND score < 0.2::DOUBLE
"""

COHORT_COMPARISON = f"""
WITH {_SCORED_CTES},
members AS (
    SELECT 'all_churners' AS cohort, customer_key FROM latest WHERE outcome
    UNION ALL SELECT 'confident_misses', customer_key FROM latest WHERE outcome AND score < 0.2::DOUBLE
)
SELECT cohort, feature, count(value) AS customers, avg(value) AS mean_value
FROM (SELECT unnest(['all_churners', 'confident_misses']) AS cohort, feature FROM ranges)
LEFT JOIN (FROM members JOIN scaled USING (customer_key)) USING (cohort, feature)
GROUP BY cohort, feature
"""

ACTIVITY_BY_CORRECTNESS = f"""
WITH {_SCORED_CTES}
SELECT (score > 0.5) = outcome AS correct, count(*) AS customers, min(transaction_count) AS min_count,
    avg(transaction_count) AS mean_count, median(transaction_count::DOUBLE) AS median_count,
    max(transaction_count) AS max_count
FROM latest JOIN customers USING (customer_key) GROUP BY correct
"""

ERRORS_BY_LEVEL = f"""
WITH {_SCORED_CTES}
SELECT category, replacement AS level_name, {CONFUSION_COUNTS}, {CAMPAIGN_RATES}
FROM levels JOIN level_map USING (category, level_name)
JOIN (SELECT *, score > 0.46::DOUBLE AS predicted FROM latest) USING (customer_key)
GROUP BY category, replacement
"""

CHURN_RATE_BY_LEVEL = f"""
WITH {FEATURE_CTES}
SELECT category, replacement AS level_name, count(*) AS customers, count(*) FILTER (has_churned) AS churned,
    churned / count(*) AS churn_rate, avg(transaction_count) AS mean_transaction_count
FROM levels JOIN level_map USING (category, level_name)
JOIN customers USING (customer_key) JOIN ({CHURN_LABELS}) USING (customer_key)
GROUP BY category, replacement
"""

CUSTOMER_SURVIVAL = f"""
WITH {FEATURE_CTES.replace(TRAINING_ROWS, VALID_ROWS)},
days AS (SELECT DISTINCT customer_key, transaction_date AS day FROM {VALID_ROWS}),
stays AS (
    SELECT customer_key, min(day) FILTER (falls_silent) + 91 AS churn_date, max(max(day)) OVER () AS latest,
        churn_date <= latest AS has_left, (least(churn_date, latest) - min(day))::INT AS duration
    FROM (
        SELECT *, NOT EXISTS (
            FROM days later WHERE later.customer_key = d.customer_key AND later.day - d.day BETWEEN 1 AND 90
        ) AS falls_silent FROM days d
    ) GROUP BY customer_key
),
members AS (
    SELECT category, replacement AS level_name, duration, has_left
    FROM levels JOIN level_map USING (category, level_name) JOIN stays USING (customer_key)
)
SELECT category, level_name, day_no, count(*) FILTER (duration >= day_no) AS at_risk,
    count(*) FILTER (has_left AND duration = day_no) AS churned,
    product(1 - churned / at_risk) OVER (PARTITION BY category, level_name ORDER BY day_no) AS survival
FROM members JOIN (SELECT DISTINCT category, level_name, duration AS day_no FROM members) USING (category, level_name)
GROUP BY category, level_name, day_no
"""

UNSEEN_LEVELS = f"""
WITH {FEATURE_CTES}
SELECT category, level_name, count(*) AS customers,
    count(*) / (SELECT count(*) FROM new_customers) AS customer_share
FROM new_levels ANTI JOIN levels USING (category, level_name)
WHERE level_name IS NOT NULL GROUP BY category, level_name
"""

FEATURE_RANGE_DRIFT = f"""
WITH {FEATURE_CTES}
SELECT feature, train_mean, avg(value) AS new_mean, min(value) AS new_min, max(value) AS new_max,
    count(*) FILTER (value < -1e-9) AS n_below, count(*) FILTER (value > 1 + 1e-9) AS n_above
FROM (SELECT feature, avg(value) AS train_mean FROM ranges LEFT JOIN scaled USING (feature) GROUP BY feature)
LEFT JOIN new_scaled USING (feature)
GROUP BY feature, train_mean
"""
