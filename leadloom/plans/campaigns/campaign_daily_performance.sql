-- Ad figures and traffic per campaign and day.
SELECT *, if(sessions > 0, spend_cents / sessions, NULL) AS cents_per_session,
       (sum(spend_cents) OVER (PARTITION BY campaign_name ORDER BY day))::BIGINT
           AS spend_to_date_cents
FROM (
    SELECT campaign_name, day, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
           coalesce(sum(spend_cents), 0)::BIGINT AS spend_cents,
           coalesce(sum(sessions), 0)::BIGINT AS sessions,
           count(DISTINCT nullif(analytics_user_id, '')) AS users
    FROM (SELECT *, spend_date AS day FROM final_reports UNION ALL BY NAME SELECT * FROM feed_rows)
    WHERE campaign_name <> '' AND day IS NOT NULL
    GROUP BY ALL
)
