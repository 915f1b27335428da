-- Each user's earliest record; ties take the smallest feed, channel and campaign.
SELECT analytics_user_id, day AS first_day, source_system, source_medium, campaign_name,
       count(*) OVER (PARTITION BY analytics_user_id) AS feed_rows
FROM feed_rows
WHERE analytics_user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY analytics_user_id
    ORDER BY day NULLS LAST, source_system, source_medium NULLS FIRST, campaign_name NULLS FIRST
) = 1
