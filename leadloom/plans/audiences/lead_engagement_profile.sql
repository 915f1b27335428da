-- Each lead's web activity.
WITH top_channels AS (
    SELECT analytics_user_id AS user_id, source_medium AS top_channel
    FROM feed_rows WHERE source_medium <> '' GROUP BY 1, 2
    QUALIFY row_number()
        OVER (PARTITION BY analytics_user_id ORDER BY count(*) DESC, source_medium) = 1
)
SELECT user_id AS analytics_user_id, crm_id, count(source_system) AS feed_rows,
       coalesce(sum(sessions), 0)::BIGINT AS sessions, count(DISTINCT day) AS active_days,
       min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT nullif(campaign_name, '')) AS campaigns, top_channel
FROM leads
LEFT JOIN top_channels USING (user_id)
LEFT JOIN feed_rows ON feed_rows.analytics_user_id = user_id
GROUP BY user_id, crm_id, top_channel
