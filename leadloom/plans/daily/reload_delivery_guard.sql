-- Dates with an absent delivery keep the oldest rules' classes; the others get the newest rules'.
WITH accounts AS (
    SELECT folder_account FROM ingested_rows GROUP BY ALL HAVING count(DISTINCT source_system) = 2
),
delivered AS (SELECT * FROM feed_rows SEMI JOIN accounts USING (folder_account)),
runs AS (SELECT DISTINCT load_date FROM feed_rows),
absences AS (
    SELECT load_date, list_sort(list(feed || '/' || folder_account)) AS names
    FROM (
        SELECT * FROM runs, accounts, (VALUES ('ga4'), ('adobe')) AS feeds (feed)
        EXCEPT SELECT load_date, folder_account, source_system FROM delivered
    )
    GROUP BY load_date
),
sizes AS (
    SELECT load_date, count(*) AS n_rows,
           count(DISTINCT user_id) FILTER (delivered.date <> '' AND campaign_name <> '') AS n_leads
    FROM delivered LEFT JOIN leads ON delivered.analytics_user_id = user_id
    GROUP BY load_date
)
SELECT load_date AS processing_date, if(names IS NULL, 'replaced', 'stopped') AS outcome,
       coalesce(names, []) AS absent_deliveries,
       coalesce(n_rows, 0) AS feed_rows, coalesce(n_leads, 0) AS attributed,
       count(*) FILTER (class = 'CONVERTED') AS converted,
       count(*) FILTER (class = 'QUALIFIED') AS qualified,
       count(*) FILTER (class = 'NURTURING') AS nurturing,
       count(*) FILTER (class = 'COLD') AS cold
FROM runs
LEFT JOIN absences USING (load_date)
LEFT JOIN sizes USING (load_date)
CROSS JOIN (SELECT min(rules_version) AS oldest, max(rules_version) AS newest FROM lead_rules)
LEFT JOIN (SELECT * FROM classified_rows WHERE origin = 'current' AND is_lead)
    ON rules_version = if(names IS NULL, newest, oldest)
GROUP BY ALL
