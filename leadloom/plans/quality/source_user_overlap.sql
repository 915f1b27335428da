-- Users and their sessions by the systems that know them.
WITH totals AS (
    SELECT source_system, analytics_user_id AS user_id, sum(coalesce(sessions, 0)) AS total
    FROM feed_rows GROUP BY ALL
)
SELECT ga4.total IS NOT NULL AS in_ga4, adobe.total IS NOT NULL AS in_adobe,
       crm.origin IS NOT NULL AS in_crm, count(*) AS users,
       coalesce(sum(ga4.total), 0)::BIGINT AS ga4_sessions,
       coalesce(sum(adobe.total), 0)::BIGINT AS adobe_sessions
FROM (SELECT * FROM totals WHERE source_system = 'ga4') AS ga4
FULL JOIN (SELECT * FROM totals WHERE source_system = 'adobe') AS adobe USING (user_id)
FULL JOIN (SELECT DISTINCT origin, user_id FROM checked_rows WHERE origin = 'current') AS crm
    USING (user_id)
WHERE user_id <> ''
GROUP BY ALL
