-- Every case is set against every campaign, as exposed or as a control.
WITH accepted AS (
    SELECT * FROM classified_rows JOIN snapshots USING (snapshot_date)
    WHERE origin = 'history' AND reason IS NULL AND crm_id <> '' AND is_newest
),
cases AS (
    SELECT own.line_id, own.user_id, own.status, own.snapshot_date,
           later.snapshot_date AS next_date, later.class = 'CONVERTED' AS converts
    FROM accepted AS own
    JOIN accepted AS later ON later.crm_id = own.crm_id AND later.snapshot_no = own.snapshot_no + 1
    WHERE own.class <> 'CONVERTED'
),
seen AS (
    SELECT DISTINCT line_id, campaign_name, true AS saw
    FROM cases JOIN feed_rows ON analytics_user_id = user_id
    WHERE day >= snapshot_date AND day < next_date
),
strata AS (
    SELECT campaign_name, count(saw) AS n_exposed, count(*) - count(saw) AS n_controls,
           count(*) FILTER (saw AND converts) AS n_converted,
           avg(converts::INT) FILTER (saw IS NULL) AS control_rate
    FROM cases CROSS JOIN campaigns LEFT JOIN seen USING (line_id, campaign_name)
    GROUP BY campaign_name, snapshot_date, status
)
SELECT campaign_name, sum(n_exposed)::BIGINT AS exposed, sum(n_controls)::BIGINT AS controls,
       sum(n_converted)::BIGINT AS converted, sum(n_exposed * control_rate) AS expected,
       converted / nullif(expected, 0) AS lift
FROM strata
WHERE n_exposed > 0 AND n_controls > 0
GROUP BY campaign_name
