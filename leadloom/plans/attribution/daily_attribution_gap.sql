-- Each run's campaign for a lead, against the first one in all deliveries up to that run.
WITH runs AS (SELECT DISTINCT load_date AS run_date FROM feed_rows),
verdicts AS (
    SELECT run_date,
           first(campaign_name ORDER BY date, campaign_name) AS known,
           first(campaign_name ORDER BY date, campaign_name) FILTER (load_date = run_date) AS given
    FROM runs JOIN ingested_rows ON load_date <= run_date
    WHERE date <> '' AND campaign_name <> '' AND analytics_user_id IN (SELECT user_id FROM leads)
    GROUP BY run_date, analytics_user_id
)
SELECT run_date AS load_date, count(*) FILTER (given = known) AS agreeing,
       count(*) FILTER (given <> known) AS differing, count(known) - count(given) AS forgotten,
       agreeing / nullif(count(known), 0) AS agreement_rate
FROM runs LEFT JOIN verdicts USING (run_date)
GROUP BY run_date
