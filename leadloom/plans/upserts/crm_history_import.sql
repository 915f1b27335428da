-- Each lead's latest accepted row, and the snapshots that accepted it.
SELECT crm_id, user_id AS analytics_user_id, status, date, score AS lead_score,
       nullif(product_interest, '') AS product_interest,
       min(snapshot_date) OVER same_lead AS first_seen,
       max(snapshot_date) OVER same_lead AS last_seen,
       count(*) OVER same_lead AS snapshots
FROM screened_rows
WHERE origin = 'history' AND reason IS NULL AND crm_id <> ''
WINDOW same_lead AS (PARTITION BY crm_id)
QUALIFY snapshot_date = last_seen
