-- The last report of each ad and day, and how far it is from the first.
SELECT ad_id, spend_date, report_id, platform, campaign_name,
       impressions, ad_clicks, spend_cents, conversions,
       count(*) OVER ad_day AS reports,
       coalesce(spend_cents, 0) - first_value(coalesce(spend_cents, 0))
           OVER (ad_day ORDER BY report_id) AS restated_cents
FROM ad_spend
WINDOW ad_day AS (PARTITION BY ad_id, spend_date)
QUALIFY report_id = max(report_id) OVER ad_day
