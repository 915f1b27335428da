-- Leads in no ingested row, with the rows that come closest.
WITH exact AS (SELECT analytics_user_id AS id, count(*) AS n FROM feed_rows GROUP BY 1),
loose AS (
    SELECT lower(regexp_replace(analytics_user_id,
               '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS id,
           count(*) AS n
    FROM feed_rows GROUP BY 1
)
SELECT user_id AS analytics_user_id, crm_id,
       CASE WHEN exact.n > 0 THEN 'unlisted_account'
            WHEN loose.n > 0 THEN 'id_format' ELSE 'never_seen' END AS cause,
       coalesce(exact.n, loose.n, 0) AS feed_rows
FROM leads
LEFT JOIN exact ON exact.id = user_id
LEFT JOIN loose ON loose.id = lower(user_id)
WHERE user_id NOT IN (SELECT analytics_user_id FROM ingested_rows)
