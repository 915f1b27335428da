-- Leads per first-touch campaign and class.
SELECT campaign_name, count(*) AS leads,
       count(*) FILTER (class = 'CONVERTED') AS converted,
       count(*) FILTER (class = 'QUALIFIED') AS qualified,
       count(*) FILTER (class = 'NURTURING') AS nurturing,
       count(*) FILTER (class = 'COLD') AS cold,
       converted / count(*) AS conversion_rate
FROM leads LEFT JOIN first_touches USING (user_id)
GROUP BY campaign_name
