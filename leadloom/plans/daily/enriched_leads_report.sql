-- One date of the leads table, ranked by class and falling score.
SELECT * RENAME (pipeline_run_id AS run_id),
       rank() OVER (ORDER BY lead_classification, lead_score DESC) AS sort_rank
FROM leads_table
WHERE processing_date = DATE '2025-03-31'
