"""DuckDB reference queries that compute each streaming job's final output from the full input."""

from ebbline.plans.features_sql import CUSTOMER_SUMMARY
from ebbline.plans.intake_sql import VALUE_COLUMNS
from ebbline.plans.labels_sql import VALID_ROWS
from ebbline.plans.score_reports_sql import CONFUSION_COUNTS, LABELLED_SCORES

CURRENT_FEED_ROWS = f"""
SELECT row_id, message_id, delivered_at, count(DISTINCT message_id) OVER (PARTITION BY row_id) AS n_versions,
    {VALUE_COLUMNS}
FROM activity_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivered_at DESC, message_id DESC) = 1
"""

RUNNING_FEATURES = f"""
SELECT customer_key, transaction_count, last_date, last_bet_nb, total_deposit_nb, bet_amount_var, mean_gap_all,
    mean_gap_last3
FROM ({CUSTOMER_SUMMARY.format(rows=VALID_ROWS)})
"""

CHURN_SPELLS = f"""
WITH gaps AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_key ORDER BY transaction_date) AS gap
    FROM {VALID_ROWS}
),
spells AS (
    SELECT customer_key, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS n_rows
    FROM (
        SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_key ORDER BY transaction_date) AS spell_no
        FROM gaps
    )
    GROUP BY customer_key, spell_no
)
SELECT *, lead(first_date) OVER (PARTITION BY customer_key ORDER BY first_date) AS return_date,
    max(last_date) OVER () - last_date > 90 AS has_churned
FROM spells
"""

DAILY_SCORE_QUALITY = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {CONFUSION_COUNTS},
    (tp + tn) / count(*) AS accuracy
FROM (SELECT *, score > 0.46::DOUBLE AS predicted FROM {LABELLED_SCORES}) GROUP BY model, score_date
"""
