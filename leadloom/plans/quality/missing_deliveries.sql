-- Runs of days on which an expected delivery is absent.
WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM feed_rows
),
missing AS (
    SELECT source_system, folder_account, load_date
    FROM (VALUES ('ga4'), ('adobe')) AS feeds(source_system), ingest_accounts, calendar
    EXCEPT
    SELECT source_system, folder_account, load_date FROM feed_rows
)
SELECT source_system, folder_account, min(load_date) AS first_date, max(load_date) AS last_date,
       count(*) AS days
FROM (SELECT *, load_date - row_number()
                    OVER (PARTITION BY source_system, folder_account ORDER BY load_date)::INT AS run
      FROM missing)
GROUP BY source_system, folder_account, run
