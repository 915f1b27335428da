-- Terms shared by the statements beside the queries. DuckDB dialect.
WITH

-- Adobe rows under the unified names, with their day.
adobe_rows AS (
    SELECT 'adobe' AS source_system, folder_account, load_date,
           coalesce(custom_user_id, '') AS analytics_user_id,
           coalesce(CAST(day AS VARCHAR), '') AS date,
           report_suite_id AS account_id, account_name, marketing_channel AS source_medium,
           campaign AS campaign_name, visits AS sessions, day
    FROM (
        SELECT *, regexp_replace(date, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS spaced,
               CASE WHEN regexp_full_match(spaced, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                         AND spaced NOT LIKE '% 0000'
                    THEN CAST(try_strptime(spaced, '%b %d, %Y') AS DATE) END AS day
        FROM adobe_sessions
    )
),

-- The rows of both feeds under the unified names, with their day.
feed_rows AS (
    SELECT 'ga4' AS source_system, folder_account, load_date,
           coalesce(custom_dimension_user_id, '') AS analytics_user_id, date,
           property_id AS account_id, property_name AS account_name,
           source_medium, campaign_name, sessions,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
                THEN TRY_CAST(date AS DATE) END AS day
    FROM ga4_sessions
    UNION ALL
    SELECT * FROM adobe_rows
),

ingested_rows AS (
    SELECT * FROM feed_rows WHERE folder_account IN (SELECT folder_account FROM ingest_accounts)
),

-- The data lines of the uploaded CSV files, cut into cells.
uploaded_cells AS (
    SELECT line_id, cells[1] AS analytics_user_id, cells[2] AS crm_id, cells[3] AS status,
           cells[4] AS date, cells[5] AS lead_score, cells[6] AS last_interaction_days,
           cells[7] AS product_interest
    FROM (
        SELECT line_id, [
            CASE WHEN cell LIKE '"%'
                 THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS cells
        FROM crm_lines
        WHERE line_no <> 1 AND line <> ''
    )
),

-- CRM rows of every origin, with the trimmed user id, the score and any validation fault.
checked_rows AS (
    SELECT * EXCLUDE (bare_score),
           CASE WHEN lead_score = '' THEN 0
                WHEN regexp_full_match(bare_score, '[+-]?[0-9]+(_[0-9]+)*')
                THEN TRY_CAST(replace(bare_score, '_', '') AS BIGINT) END AS score,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
                THEN TRY_CAST(date AS DATE) END AS lead_day,
           CASE WHEN user_id = '' THEN 'missing_analytics_user_id'
                WHEN score IS NULL THEN 'invalid_lead_score' END AS fault
    FROM (
        SELECT origin, line_id, snapshot_date, correction_id, changed_at,
               coalesce(raw.analytics_user_id, '') AS analytics_user_id,
               coalesce(crm_id, '') AS crm_id, coalesce(status, '') AS status,
               coalesce(date, '') AS date, coalesce(raw.lead_score, '') AS lead_score,
               coalesce(last_interaction_days, '') AS last_interaction_days,
               coalesce(product_interest, '') AS product_interest,
               regexp_replace(coalesce(raw.analytics_user_id, ''),
                   '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
                   AS user_id,
               regexp_replace(raw.lead_score,
                   '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
                   AS bare_score
        FROM (
            SELECT 'current' AS origin, * FROM crm_leads
            UNION ALL BY NAME SELECT 'history' AS origin, * FROM crm_history
            UNION ALL BY NAME SELECT 'correction' AS origin, * FROM crm_corrections
            UNION ALL BY NAME SELECT 'upload' AS origin, * FROM uploaded_cells
        ) AS raw
    )
),

-- The same rows with the reason to reject them, duplicates within a snapshot included.
screened_rows AS (
    SELECT *,
           min(line_id) FILTER (fault IS NULL)
               OVER (PARTITION BY origin, snapshot_date, crm_id) AS first_line_id,
           coalesce(fault, CASE WHEN line_id > first_line_id THEN 'duplicate_crm_id' END) AS reason
    FROM checked_rows
),

newest_rules AS (SELECT * FROM lead_rules ORDER BY rules_version DESC LIMIT 1),

-- Valid rows under each version of the rules. A lead is the first accepted row of its user.
classified_rows AS (
    SELECT screened_rows.*, rules_version,
           rules_version = (SELECT rules_version FROM newest_rules) AS is_newest,
           line_id = min(line_id) FILTER (reason IS NULL)
               OVER (PARTITION BY origin, snapshot_date, user_id) AS is_lead,
           CASE WHEN list_contains(converted_statuses, status) THEN 'CONVERTED'
                WHEN list_contains(qualified_statuses, status)
                     AND score >= qualified_lead_score_threshold THEN 'QUALIFIED'
                WHEN list_contains(nurturing_statuses, status) THEN 'NURTURING'
                ELSE 'COLD' END AS class
    FROM screened_rows, lead_rules
    WHERE fault IS NULL
),

leads AS (SELECT * FROM classified_rows WHERE origin = 'current' AND is_lead AND is_newest),

first_touches AS (
    SELECT analytics_user_id AS user_id, date AS touch_date, campaign_name
    FROM feed_rows
    WHERE analytics_user_id <> '' AND date <> '' AND campaign_name <> ''
    QUALIFY row_number() OVER (PARTITION BY analytics_user_id ORDER BY date, campaign_name) = 1
),

latest_corrections AS (
    SELECT * FROM checked_rows
    WHERE origin = 'correction' AND fault IS NULL AND crm_id <> ''
    QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY changed_at DESC, correction_id DESC) = 1
),

snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM crm_history GROUP BY snapshot_date
),

-- The first row of each CRM id in each past snapshot, valid or not.
snapshot_rows AS (
    SELECT * FROM checked_rows JOIN snapshots USING (snapshot_date)
    WHERE origin = 'history' AND crm_id <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_id) = 1
),

final_reports AS (
    SELECT * FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY ad_id, spend_date ORDER BY report_id DESC) = 1
),

-- The leads table after one daily run for every load date.
leads_table AS (
    SELECT analytics_user_id, date, '' AS crm_id, '' AS status, 0::BIGINT AS lead_score,
           NULL::VARCHAR AS product_interest, campaign_name, account_id, account_name,
           source_medium, sessions, 0::BIGINT AS conversions, 0::DOUBLE AS total_revenue,
           source_system, '' AS lead_classification, load_date AS processing_date,
           '' AS pipeline_run_id
    FROM ingested_rows
    UNION ALL
    SELECT user_id, leads.date, crm_id, status, score, nullif(product_interest, ''),
           touch.campaign_name, '', '', '', 0, 0, 0, 'crm', class, runs.load_date, ''
    FROM leads
    CROSS JOIN (SELECT load_date FROM feed_rows UNION SELECT DATE '2025-03-31') AS runs
    LEFT JOIN (
        SELECT * FROM ingested_rows
        WHERE date <> '' AND campaign_name <> ''
        QUALIFY row_number()
            OVER (PARTITION BY load_date, analytics_user_id ORDER BY date, campaign_name) = 1
    ) AS touch ON touch.load_date = runs.load_date AND touch.analytics_user_id = user_id
)
