"""DuckDB reference queries for the label jobs, run against views named after the input tables."""

VALID_ROWS = (
    "(FROM activity WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL)"
)
TRAINING_ROWS = "(FROM activity WHERE customer_key IS NOT NULL AND transaction_date < DATE '2019-06-27')"

CHURN_LABELS = f"""
SELECT customer_key, max(transaction_date) AS last_date,
    ((SELECT max(transaction_date) FROM {TRAINING_ROWS}) - last_date)::INT AS days_inactive,
    (SELECT max(transaction_date) FROM {TRAINING_ROWS}) - last_date > 90 AS has_churned
FROM {TRAINING_ROWS} GROUP BY customer_key
"""

FORWARD_CHURN_LABELS = f"""
SELECT customer_key, min(transaction_date) AS next_date, next_date IS NULL AS has_churned_forward
FROM (SELECT DISTINCT customer_key FROM {TRAINING_ROWS})
LEFT JOIN (FROM activity WHERE transaction_date BETWEEN DATE '2019-06-27' AND DATE '2019-09-25')
    USING (customer_key)
GROUP BY customer_key
"""

BALANCED_WEIGHTS = f"""
SELECT customer_key, has_churned,
    count(*) OVER () / (count(DISTINCT has_churned) OVER () * count(*) OVER (PARTITION BY has_churned)) AS weight
FROM ({CHURN_LABELS})
"""

CHURN_RULE_SENSITIVITY = f"""
WITH labelled AS (FROM ({CHURN_LABELS}) JOIN ({FORWARD_CHURN_LABELS}) USING (customer_key)),
counted AS (
    SELECT rule_days, (SELECT count(*) FROM labelled) AS customers,
        (SELECT count(*) FROM labelled WHERE days_inactive > rule_days) AS churned,
        (SELECT count(next_date) FROM labelled WHERE days_inactive > rule_days) AS came_back
    FROM (VALUES (30), (60), (90), (120), (180)) rules(rule_days)
)
SELECT *, churned / nullif(customers, 0) AS churn_rate, came_back / nullif(churned, 0) AS return_rate FROM counted
"""

LABEL_AGREEMENT_BY_PACE = f"""
WITH paces AS (
    SELECT customer_key, CASE
        WHEN count(*) = 1 THEN 'single'
        WHEN max(transaction_date) - min(transaction_date) > 60 * (count(*) - 1) THEN 'slow'
        ELSE 'regular'
    END AS pace
    FROM {TRAINING_ROWS} GROUP BY customer_key
)
SELECT pace, has_churned, has_churned_forward, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY pace) AS pace_share
FROM paces JOIN ({CHURN_LABELS}) USING (customer_key) JOIN ({FORWARD_CHURN_LABELS}) USING (customer_key)
GROUP BY pace, has_churned, has_churned_forward
"""

ROLLING_CUTOFF_SNAPSHOTS = f"""
WITH cutoffs AS (SELECT (DATE '2018-07-27' + to_months(n::INT))::DATE AS cutoff FROM range(12) months(n)),
earlier AS (
    SELECT *, transaction_date - lag(transaction_date) OVER in_order AS gap,
        count(*) OVER (PARTITION BY cutoff, customer_key) - row_number() OVER in_order AS rows_after
    FROM cutoffs JOIN {VALID_ROWS} ON transaction_date < cutoff
    WINDOW in_order AS (PARTITION BY cutoff, customer_key ORDER BY transaction_date, row_id)
)
SELECT cutoff, customer_key, count(*) AS transaction_count,
    coalesce(sum(deposit_nb), 0)::BIGINT AS total_deposit_nb,
    avg(gap) AS mean_gap_all, avg(gap) FILTER (rows_after < 3) AS mean_gap_last3,
    max(max(transaction_date)) OVER (PARTITION BY cutoff) - max(transaction_date) > 90 AS has_churned,
    NOT EXISTS (
        FROM activity later
        WHERE later.customer_key = earlier.customer_key AND later.transaction_date BETWEEN cutoff AND cutoff + 90
    ) AS has_churned_forward
FROM earlier GROUP BY cutoff, customer_key
"""
