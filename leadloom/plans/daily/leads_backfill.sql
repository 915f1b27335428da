-- The rows of the leads table per delivered date, source, class and campaign.
SELECT processing_date, source_system, lead_classification, campaign_name, count(*) AS row_count
FROM leads_table
WHERE processing_date IN (SELECT load_date FROM feed_rows)
GROUP BY ALL
