-- Counts of doubtful rows per delivered folder.
WITH delivered AS (
    SELECT 'ga4' AS source_system, folder_account, load_date,
           [property_id, property_name, date, custom_dimension_user_id, source_medium,
            campaign_name, sessions::VARCHAR] AS record
    FROM ga4_sessions
    UNION ALL
    SELECT 'adobe', folder_account, load_date,
           [report_suite_id, account_name, date, custom_user_id, marketing_channel,
            campaign, visits::VARCHAR]
    FROM adobe_sessions
),
repeats AS (
    SELECT source_system, folder_account, load_date,
           count(*) - count(DISTINCT record) AS repeated_rows,
           count(*) FILTER (load_date > first_loaded) AS resent_rows
    FROM (SELECT *, min(load_date)
                        OVER (PARTITION BY source_system, folder_account, record) AS first_loaded
          FROM delivered)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT source_system, folder_account, load_date, count(*) AS feed_rows,
           count(*) FILTER (analytics_user_id = '') AS anonymous_rows,
           count(*) FILTER (coalesce(campaign_name, '') = '') AS untagged_rows,
           count(*) FILTER (day IS NULL) AS undated_rows,
           count(*) FILTER (load_date - day >= 2) AS late_rows,
           count(*) FILTER (day > load_date) AS future_rows,
           count(*) FILTER (sessions IS NULL OR sessions < 0) AS bad_count_rows
    FROM feed_rows GROUP BY ALL
) JOIN repeats USING (source_system, folder_account, load_date)
