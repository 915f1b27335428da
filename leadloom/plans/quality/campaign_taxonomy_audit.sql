-- Rows whose campaign is unlisted or used outside its dates.
SELECT source_system, campaign_name, issue, count(*) AS row_count,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (
    SELECT uses.*, CASE WHEN platform IS NULL THEN 'unknown_campaign'
                        WHEN day < start_date THEN 'before_start'
                        WHEN day > end_date THEN 'after_end' END AS issue
    FROM (SELECT source_system, campaign_name, day, load_date FROM feed_rows
          UNION ALL SELECT 'ads', campaign_name, spend_date, load_date FROM ad_spend) AS uses
    LEFT JOIN campaigns USING (campaign_name)
)
WHERE campaign_name <> '' AND issue IS NOT NULL
GROUP BY ALL
