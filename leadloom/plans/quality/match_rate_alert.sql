-- The share of the leads that each load date's deliveries match.
SELECT load_date, matched, total - matched AS no_match, matched / nullif(total, 0) AS match_rate,
       coalesce(match_rate < 0.70, false) AS alert
FROM (
    SELECT load_date, (SELECT count(*) FROM leads) AS total,
           (SELECT count(DISTINCT analytics_user_id) FROM ingested_rows AS i
            WHERE i.load_date = runs.load_date
              AND analytics_user_id IN (SELECT user_id FROM leads)) AS matched
    FROM (SELECT DISTINCT load_date FROM feed_rows) AS runs
)
