-- The rows of deleted users, and the others, in each partition of the four personal tables.
WITH current_rows AS (SELECT * FROM checked_rows WHERE origin = 'current'),
deleted AS (
    SELECT DISTINCT user_id FROM checked_rows
    WHERE origin = 'history' AND crm_id <> '' AND user_id <> '' AND lead_day >= DATE '2024-03-31'
      AND crm_id NOT IN (SELECT crm_id FROM current_rows)
      AND user_id NOT IN (SELECT user_id FROM current_rows)
),
stored (table_name, partition_date, written_id) AS (
    SELECT 'sessions', load_date, analytics_user_id FROM ingested_rows
    UNION ALL
    SELECT 'leads', processing_date, analytics_user_id FROM leads_table
    WHERE processing_date = DATE '2025-03-31'
    UNION ALL
    SELECT if(reason IS NULL, 'lead_history', 'dead_letter'), snapshot_date, analytics_user_id
    FROM screened_rows WHERE origin = 'history'
)
SELECT table_name, partition_date, count(user_id) AS erased_rows,
       count(DISTINCT user_id) AS erased_users, count(*) - count(user_id) AS kept_rows
FROM stored
LEFT JOIN deleted ON user_id = regexp_replace(
    written_id, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
GROUP BY ALL
