-- The least-squares line of ln(sessions) on ln(spend) per platform.
WITH points AS (
    SELECT platform, ln(cents) AS x, ln(total) AS y
    FROM (SELECT campaign_name, spend_date AS day, sum(spend_cents) AS cents
          FROM final_reports GROUP BY ALL HAVING cents > 0)
    JOIN (SELECT campaign_name, day, sum(sessions) AS total
          FROM feed_rows GROUP BY ALL HAVING total > 0) USING (campaign_name, day)
    JOIN campaigns USING (campaign_name)
)
SELECT platform, count(*) AS points,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY platform
