-- Traffic totals with subtotals.
SELECT (3 - grouping(source_system) - grouping(folder_account) - grouping(channel))::INT AS level,
       source_system, folder_account, channel, count(*) AS feed_rows,
       coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(sessions) FILTER (analytics_user_id = ''), 0)::BIGINT AS anonymous_sessions,
       count(DISTINCT nullif(analytics_user_id, '')) AS users
FROM (SELECT *, coalesce(source_medium, '') AS channel FROM feed_rows)
GROUP BY ROLLUP (source_system, folder_account, channel)
HAVING count(*) > 0
