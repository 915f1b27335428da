-- Each campaign's spend, divided by its first-touch leads and by their conversions.
SELECT campaign_name, coalesce(cents, 0) AS spend_cents, coalesce(won, 0) AS leads,
       coalesce(closed, 0) AS converted, spend_cents / won AS cents_per_lead,
       spend_cents / nullif(closed, 0) AS cents_per_conversion
FROM (SELECT campaign_name, sum(spend_cents)::BIGINT AS cents
      FROM final_reports WHERE campaign_name <> '' GROUP BY 1)
FULL JOIN (SELECT campaign_name, count(*) AS won, count(*) FILTER (class = 'CONVERTED') AS closed
           FROM leads JOIN first_touches USING (user_id) GROUP BY 1) USING (campaign_name)
