-- Unconverted users with three active days in the two weeks before the run date.
SELECT analytics_user_id,
       if(analytics_user_id IN (SELECT user_id FROM checked_rows WHERE origin = 'current'),
          'open_lead', 'no_lead') AS segment,
       count(DISTINCT day) AS active_days, max(day) AS last_day,
       first(campaign_name ORDER BY day DESC, campaign_name) FILTER (campaign_name <> '')
           AS last_campaign
FROM feed_rows
WHERE analytics_user_id <> '' AND day BETWEEN DATE '2025-03-17' AND DATE '2025-03-30'
  AND analytics_user_id NOT IN (
      SELECT user_id FROM checked_rows, newest_rules
      WHERE origin = 'current' AND list_contains(converted_statuses, status))
GROUP BY analytics_user_id
HAVING active_days >= 3
