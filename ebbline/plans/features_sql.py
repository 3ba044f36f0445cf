"""DuckDB reference queries for the feature jobs, run against views named after the input tables."""

from ebbline.plans.labels_sql import CHURN_LABELS, TRAINING_ROWS
from ebbline.schema import NUMERIC_FEATURES

NUMERIC_COLUMNS = ", ".join(NUMERIC_FEATURES)
SCORING_ROWS = "(FROM scoring_activity WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL)"

CUSTOMER_SUMMARY = """
SELECT customer_key,
    max(gender) AS gender, max(acquisition_channel_id) AS acquisition_channel_id, max(segment) AS segment,
    round_even(median(age_days::DOUBLE) / 365.4, 0)::INT AS age,
    count(*) AS transaction_count,
    max(bet_nb) FILTER (rows_after = 0) AS last_bet_nb,
    median(stake) AS median_bet_amount,
    coalesce(sum(deposit_nb), 0)::BIGINT AS total_deposit_nb,
    median(deposit_nb::DOUBLE) AS median_deposit_nb,
    (DATE '2019-09-25' - min(registration_date))::INT AS tenure_days,
    avg(deposit_nb) AS mean_deposit_nb,
    avg(gap) FILTER (rows_after < 3) AS mean_gap_last3,
    avg(gap) AS mean_gap_all,
    var_samp(deposit_nb) AS deposit_nb_var, var_samp(stake) AS bet_amount_var,
    var_samp(bet_nb) AS bet_nb_var, var_samp(revenue) AS net_revenue_var,
    max(transaction_date) AS last_date
FROM (
    SELECT *,
        CASE WHEN isfinite(bet_amount) THEN bet_amount END AS stake,
        CASE WHEN isfinite(net_revenue) THEN net_revenue END AS revenue,
        DATE '2019-09-25' - make_date(CASE WHEN date_of_birth BETWEEN 1 AND 9999 THEN date_of_birth END, 1, 1)
            AS age_days,
        transaction_date - lag(transaction_date) OVER in_order AS gap,
        count(*) OVER (PARTITION BY customer_key) - row_number() OVER in_order AS rows_after
    FROM {rows} WINDOW in_order AS (PARTITION BY customer_key ORDER BY transaction_date, row_id)
)
GROUP BY customer_key
"""

_UNPIVOT_LEVELS = """
SELECT customer_key, unnest(['gender', 'acquisition_channel_id', 'segment']) AS category,
    unnest([gender, acquisition_channel_id, segment]) AS level_name
FROM {customers}
"""

_UNPIVOT_NUMERIC = f"""
SELECT customer_key, unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{NUMERIC_COLUMNS}]::DOUBLE[]) AS value
FROM {{customers}}
"""

# One row per customer and feature, encoded and imputed. ``place`` orders the one-hot features and is null otherwise.
_ENCODED_VALUES = """
SELECT customer_key, feature, NULL AS place, coalesce(value, fill_value) AS value
FROM {values} JOIN medians USING (feature)
UNION ALL
SELECT customer_key, feature, place,
    (coalesce(level_map.replacement, level_name) IS NOT DISTINCT FROM indicators.replacement)::DOUBLE
FROM {levels} LEFT JOIN level_map USING (category, level_name) JOIN indicators USING (category)
"""

_SCALED_VALUES = """
SELECT customer_key, feature, place, (value - min_value) / coalesce(nullif(max_value - min_value, 0), 1) AS value
FROM {cells} JOIN ranges USING (feature)
"""

_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (feature = '{name}') AS {name}" for name in NUMERIC_FEATURES
)
_ONE_HOT = (
    "coalesce(list(value ORDER BY place) FILTER (place IS NOT NULL), []) AS one_hot"
)

# Shared CTEs that derive the training and scoring matrices from their activity tables.
FEATURE_CTES = f"""
customers AS ({CUSTOMER_SUMMARY.format(rows=TRAINING_ROWS)}),
levels AS ({_UNPIVOT_LEVELS.format(customers="customers")}),
level_counts AS (
    SELECT category, level_name, count(*) AS customers FROM levels WHERE level_name IS NOT NULL GROUP BY ALL
),
level_map AS (
    SELECT *, first(level_name) OVER (PARTITION BY category ORDER BY customers DESC, level_name) AS mode,
        CASE WHEN customers > 100 THEN level_name
             WHEN sum(customers) FILTER (customers <= 100) OVER (PARTITION BY category) >= 50
                 THEN category || '_other'
             ELSE mode
        END AS replacement
    FROM level_counts
),
indicators AS (
    SELECT category, replacement, category || '_' || replacement AS feature,
        row_number() OVER (ORDER BY category <> 'gender', category, replacement) AS place
    FROM (SELECT DISTINCT category, replacement FROM level_map)
),
unfilled AS ({_UNPIVOT_NUMERIC.format(customers="customers")}),
medians AS (
    SELECT feature, coalesce(median(value), 0) AS fill_value
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN unfilled USING (feature) GROUP BY feature
),
cells AS ({_ENCODED_VALUES.format(values="unfilled", levels="levels")}),
ranges AS (
    SELECT feature, coalesce(min(value), 0) AS min_value, coalesce(max(value), 0) AS max_value
    FROM cells FULL JOIN medians USING (feature) GROUP BY feature
),
scaled AS ({_SCALED_VALUES.format(cells="cells")}),
matrix AS (SELECT customer_key, {_ONE_HOT}, {_PIVOT_COLUMNS} FROM scaled GROUP BY customer_key),
new_customers AS ({CUSTOMER_SUMMARY.format(rows=SCORING_ROWS)}),
new_levels AS ({_UNPIVOT_LEVELS.format(customers="new_customers")}),
new_unfilled AS ({_UNPIVOT_NUMERIC.format(customers="new_customers")}),
new_cells AS ({_ENCODED_VALUES.format(values="new_unfilled", levels="new_levels")}),
new_scaled AS ({_SCALED_VALUES.format(cells="new_cells")})
"""

CHURN_OVERVIEW = f"""
WITH {FEATURE_CTES}
SELECT customers.*, days_inactive, has_churned FROM customers JOIN ({CHURN_LABELS}) USING (customer_key)
"""

CUSTOMER_PROFILE = f"""
WITH {FEATURE_CTES} SELECT customer_key, gender, acquisition_channel_id, segment, age, tenure_days FROM customers
"""

BETTING_AGGREGATES = f"""
WITH {FEATURE_CTES}
SELECT customer_key, transaction_count, last_bet_nb, median_bet_amount, median_deposit_nb, mean_deposit_nb,
    total_deposit_nb
FROM customers
"""

ACTIVITY_VARIANCES = f"""
WITH {FEATURE_CTES} SELECT customer_key, deposit_nb_var, bet_amount_var, bet_nb_var, net_revenue_var FROM customers
"""

MEAN_GAPS = f"""
WITH {FEATURE_CTES}
SELECT customer_key, transaction_count - 1 AS n_gaps, mean_gap_all, mean_gap_last3 FROM customers
"""

TRANSACTION_GAPS = f"""
SELECT row_id, customer_key, transaction_date, row_number() OVER in_order AS seq_no,
    (transaction_date - lag(transaction_date) OVER in_order)::INT AS gap_days
FROM {TRAINING_ROWS} WINDOW in_order AS (PARTITION BY customer_key ORDER BY transaction_date, row_id)
"""

FILLED_FEATURES = f"WITH {FEATURE_CTES} SELECT customer_key, {_PIVOT_COLUMNS} FROM cells GROUP BY customer_key"

FEATURE_CHECKS = f"""
WITH {FEATURE_CTES}
SELECT feature, count(customer_key) AS customers, count(customer_key) - count(value) AS missing_before,
    missing_before / nullif(count(customer_key), 0) AS missing_share, 0::BIGINT AS missing_after
FROM medians LEFT JOIN unfilled USING (feature) GROUP BY feature
"""

_BIN_CTES = f"""
{FEATURE_CTES},
positions AS (
    SELECT feature, sorted, edge_no::INT AS edge_no, (len(sorted) - 1) * edge_no / 12 AS position
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted, unnest(range(13)) AS edge_no
        FROM cells WHERE place IS NULL GROUP BY feature
    )
),
neighbours AS (
    SELECT *, sorted[floor(position)::INT + 1] AS lower, sorted[ceil(position)::INT + 1] AS upper FROM positions
),
edges AS (
    SELECT *, coalesce(edge - lag(edge) OVER (PARTITION BY feature ORDER BY edge_no) > 1e-8, true) AS is_kept
    FROM (SELECT feature, edge_no, lower + (upper - lower) * (position - floor(position)) AS edge FROM neighbours)
),
bins AS (
    SELECT customer_key, feature, len(inner_edges) AS last_bin,
        len([edge FOR edge IN inner_edges IF edge <= value + 1e-8])::INT AS bin
    FROM cells JOIN (
        SELECT feature, list(edge ORDER BY edge_no)[2:-2] AS inner_edges FROM edges WHERE is_kept GROUP BY feature
    ) USING (feature)
)
"""

QUANTILE_BIN_EDGES = f"WITH {_BIN_CTES} FROM edges"

QUANTILE_BINS = f"""
WITH {_BIN_CTES}
SELECT customer_key, {", ".join(f"max(bin) FILTER (feature = '{name}') AS {name}_bin" for name in NUMERIC_FEATURES)}
FROM bins GROUP BY customer_key
"""

QUANTILE_BIN_INDICATORS = f"""
WITH {_BIN_CTES}
SELECT customer_key, flatten(list(
    [(n = bin)::DOUBLE FOR n IN range(last_bin + 1)] ORDER BY list_position({list(NUMERIC_FEATURES)}, feature)
)) AS one_hot
FROM bins GROUP BY customer_key
"""

RARE_LEVEL_MAP = f"""
WITH {FEATURE_CTES}
SELECT category, level_name, customers, level_name = mode AS is_mode, replacement,
    sum(customers) OVER (PARTITION BY category, replacement)::BIGINT AS merged_customers
FROM level_map
"""

ONE_HOT_FEATURES = f"""
WITH {FEATURE_CTES}
SELECT customer_key, {_ONE_HOT},
    coalesce(list(feature ORDER BY place) FILTER (place IS NOT NULL AND value = 1), []) AS hot_features
FROM cells GROUP BY customer_key
"""

PREPROCESSING_STATE = f"""
WITH {FEATURE_CTES} SELECT feature, fill_value, min_value, max_value FROM ranges LEFT JOIN medians USING (feature)
"""

TRAINING_MATRIX = f"""
WITH {FEATURE_CTES} SELECT matrix.*, has_churned FROM matrix JOIN ({CHURN_LABELS}) USING (customer_key)
"""

SCORING_MATRIX = f"""
WITH {FEATURE_CTES} SELECT customer_key, {_ONE_HOT}, {_PIVOT_COLUMNS} FROM new_scaled GROUP BY customer_key
"""
