-- Rows per feed and days of delay, with the running share.
SELECT source_system, (load_date - day)::INT AS delay_days, count(*) AS feed_rows,
       sum(count(*)) OVER (PARTITION BY source_system ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY source_system) AS share_arrived
FROM feed_rows
WHERE day <= load_date
GROUP BY 1, 2
