-- Each campaign's credit for converted leads under four models.
WITH touches AS (
    SELECT *, row_number() OVER (journey ORDER BY day, campaign_name) AS place,
           count(*) OVER journey AS n, pow(0.5, (max(day) OVER journey - day) / 7) AS weight
    FROM (SELECT DISTINCT user_id, day, campaign_name
          FROM leads JOIN feed_rows ON feed_rows.analytics_user_id = user_id
          WHERE class = 'CONVERTED' AND campaign_name <> '' AND day IS NOT NULL)
    WINDOW journey AS (PARTITION BY user_id)
)
SELECT campaign_name, count(DISTINCT user_id) AS leads,
       sum((place = 1)::DOUBLE) AS first_credit, sum(1 / n) AS linear_credit,
       sum(CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END)
           AS position_credit,
       sum(decay_share) AS decay_credit
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY user_id) AS decay_share FROM touches)
GROUP BY campaign_name
