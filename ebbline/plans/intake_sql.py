"""DuckDB reference queries for the ingestion jobs, run against views named after the input tables."""

VALUE_COLUMNS = """
    customer_key, transaction_date, registration_date, date_of_birth, gender, acquisition_channel_id,
    segment, bet_nb, bet_amount, deposit_nb, net_revenue
"""

_DATA_LINE_CTES = """
split AS (
    SELECT file_id, line_no, line_text,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);)*') THEN [
            trim(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ' ')
            FOR raw IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
        ] END AS fields
    FROM export_lines
),
data_lines AS (
    SELECT line.*, head.fields AS header, coalesce(len(line.fields) = len(head.fields), false) AS fits
    FROM split line JOIN split head ON head.file_id = line.file_id AND head.is_header
    WHERE NOT line.is_header AND trim(line.line_text, ' ') <> ''
),
cells AS (
    SELECT file_id, line_no, unnest(header) AS name, unnest(fields) AS field,
        generate_subscripts(header, 1) AS place
    FROM data_lines WHERE fits
),
readings AS (
    SELECT *,
        CASE WHEN field NOT IN ('', 'NA', 'NaN', 'nan', 'NULL') THEN field END AS as_text,
        CASE WHEN field LIKE '0000-%' OR field LIKE '%/0000' THEN NULL
             WHEN field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(field, '%Y-%m-%d')
             WHEN field SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}' THEN try_strptime(field, '%d/%m/%Y')
        END::DATE AS as_date,
        CASE WHEN field SIMILAR TO '-?[0-9]+([.]0)?' THEN try_cast(field AS BIGINT) END AS as_integer,
        CASE WHEN field SIMILAR TO '-?[0-9]+([.][0-9]+)?' THEN try_cast(field AS DOUBLE) END AS as_amount
    FROM cells
)
"""

_VALIDATED_LINE_CTES = f"""
{_DATA_LINE_CTES},
typed AS (
    SELECT file_id, line_no,
        max(as_integer) FILTER (name = 'customer_key') AS customer_key,
        max(as_date) FILTER (name = 'transaction_date') AS transaction_date,
        max(as_date) FILTER (name = 'regsitration_date') AS registration_date,
        max(try_cast(as_integer AS INT)) FILTER (name = 'date_of_birth') AS date_of_birth,
        max(as_text) FILTER (name = 'gender') AS gender,
        max(regexp_replace(as_text, '[.]0$', '')) FILTER (name = 'acquisition_channel_id')
            AS acquisition_channel_id,
        max(as_text) FILTER (name = 'customer_segmentation') AS segment,
        max(as_integer) FILTER (name = 'bet_nb') AS bet_nb,
        max(as_amount) FILTER (name = 'bet_amount') AS bet_amount,
        max(as_integer) FILTER (name = 'deposit_nb') AS deposit_nb,
        max(as_amount) FILTER (name = '_1') AS net_revenue,
        bool_or(as_text IS NOT NULL AND CASE
            WHEN name IN ('customer_key', 'bet_nb', 'deposit_nb') THEN as_integer IS NULL
            WHEN name = 'date_of_birth' THEN try_cast(as_integer AS INT) IS NULL
            WHEN name IN ('transaction_date', 'regsitration_date') THEN as_date IS NULL
            WHEN name IN ('bet_amount', '_1') THEN as_amount IS NULL
        END) AS unreadable
    FROM (FROM readings QUALIFY place = min(place) OVER (PARTITION BY file_id, line_no, name))
    GROUP BY file_id, line_no
),
checked AS (
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(header, [
            'customer_key', 'transaction_date', 'regsitration_date', 'date_of_birth', 'gender',
            'acquisition_channel_id', 'customer_segmentation', 'bet_nb', 'bet_amount', 'deposit_nb', '_1'
        ]) THEN 'bad_header'
        WHEN NOT fits THEN 'bad_shape'
        WHEN unreadable THEN 'bad_value'
        WHEN customer_key IS NULL OR transaction_date IS NULL THEN 'no_key_or_date'
        ELSE 'accepted'
    END AS verdict
    FROM data_lines LEFT JOIN typed USING (file_id, line_no)
)
"""

ACCEPTED_LINES = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT file_id, line_no, {VALUE_COLUMNS} FROM checked WHERE verdict = 'accepted'
"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT file_id, line_no, line_text, verdict AS reason FROM checked WHERE verdict <> 'accepted'
"""

FILE_VALIDATION_REPORT = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT file_id, count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'bad_header') AS bad_header,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    count(*) FILTER (verdict = 'no_key_or_date') AS no_key_or_date,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN checked USING (file_id)
GROUP BY file_id
"""

COLUMN_TYPE_PROFILE = f"""
WITH {_DATA_LINE_CTES}
SELECT name AS column_name,
    count(*) - count(as_text) AS n_null,
    count(*) FILTER (field SIMILAR TO '-?[0-9]+') AS n_integer,
    count(*) FILTER (field SIMILAR TO '-?[0-9]+[.][0-9]+') AS n_decimal,
    count(as_date) AS n_date,
    count(*) - n_null - n_integer - n_decimal - n_date AS n_text,
    sign(n_integer + n_decimal) + sign(n_date) + sign(n_text) > 1 AS is_mixed
FROM readings GROUP BY name
"""

ACTIVITY_INPUT_CHECKS = """
WITH days AS (
    SELECT count(*) AS n_rows FROM activity
    WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_key, transaction_date
),
customers AS (
    SELECT count(DISTINCT COLUMNS('registration_date|date_of_birth|gender|acquisition_channel_id|segment'))
    FROM activity WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT 'null_key' AS check_name, count(*) AS n_checked, count(*) - count(customer_key) AS n_failed FROM activity
UNION ALL SELECT 'null_date', count(*), count(*) - count(transaction_date) FROM activity
UNION ALL SELECT 'bad_amount', count(*),
    count(*) FILTER ((isfinite(bet_amount) AND isfinite(net_revenue)) IS NOT TRUE) FROM activity
UNION ALL SELECT 'repeated_day', count(*), count(*) FILTER (n_rows > 1) FROM days
UNION ALL SELECT 'varying_registration_date', count(*), count(*) FILTER (registration_date > 1) FROM customers
UNION ALL SELECT 'varying_date_of_birth', count(*), count(*) FILTER (date_of_birth > 1) FROM customers
UNION ALL SELECT 'varying_gender', count(*), count(*) FILTER (gender > 1) FROM customers
UNION ALL SELECT 'varying_acquisition_channel_id', count(*), count(*) FILTER (acquisition_channel_id > 1)
    FROM customers
UNION ALL SELECT 'varying_segment', count(*), count(*) FILTER (segment > 1) FROM customers
"""

ROWS_BEFORE_CUTOFF = "SELECT * FROM activity WHERE transaction_date < DATE '2019-06-27'"

MERGED_ACTIVITY = f"""
SELECT row_id, {VALUE_COLUMNS},
    CASE WHEN row_id IN (SELECT row_id FROM activity) THEN 'updated' ELSE 'inserted' END AS status
FROM activity_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivered_at DESC, message_id DESC) = 1
UNION ALL
SELECT row_id, {VALUE_COLUMNS}, 'kept' FROM activity WHERE row_id NOT IN (SELECT row_id FROM activity_feed)
"""

_CHURN_STATUS = """
SELECT customer_key, count(*) AS transaction_count, max(transaction_date) AS last_date,
    max(max(transaction_date)) OVER () - max(transaction_date) > 90 AS has_churned
FROM {rows} WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_key
"""

REFRESHED_CHURN_STATUS = f"""
SELECT later.*, earlier.has_churned AS was_churned
FROM ({_CHURN_STATUS.format(rows=f"({MERGED_ACTIVITY})")}) later
LEFT JOIN ({_CHURN_STATUS.format(rows="activity")}) earlier USING (customer_key)
"""
