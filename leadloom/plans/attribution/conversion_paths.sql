-- Leads per sequence of channels.
WITH turns AS (
    SELECT * FROM (SELECT DISTINCT user_id, class, day, source_medium AS channel
                   FROM leads JOIN feed_rows ON feed_rows.analytics_user_id = user_id
                   WHERE source_medium <> '' AND day <= lead_day)
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY user_id ORDER BY day, channel)
)
SELECT path, count(*) AS leads, count(*) FILTER (class = 'CONVERTED') AS converted,
       converted / count(*) AS conversion_rate
FROM (SELECT class, string_agg(channel, ' > ' ORDER BY day, channel) AS path
      FROM turns GROUP BY user_id, class)
GROUP BY path
