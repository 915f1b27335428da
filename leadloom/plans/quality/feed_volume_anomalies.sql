-- Days whose row count is far from the median of the seven before.
WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM feed_rows
),
daily AS (
    SELECT source_system, folder_account, load_date, count(analytics_user_id) AS n
    FROM (SELECT DISTINCT source_system, folder_account FROM feed_rows)
    CROSS JOIN calendar
    LEFT JOIN feed_rows USING (source_system, folder_account, load_date)
    GROUP BY ALL
)
SELECT source_system, folder_account, load_date, n AS feed_rows,
       (median(n) OVER week_before)::BIGINT AS baseline, if(n > baseline, 'spike', 'drop') AS kind
FROM daily
WINDOW week_before AS (PARTITION BY source_system, folder_account ORDER BY load_date
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week_before = 7 AND baseline > 0 AND (n > 2 * baseline OR n < baseline / 2)
