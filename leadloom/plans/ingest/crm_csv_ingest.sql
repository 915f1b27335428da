-- The cells of each uploaded record, and the reason to reject it.
SELECT line_id, analytics_user_id, crm_id, status, date, lead_score, last_interaction_days,
       product_interest, reason
FROM screened_rows
WHERE origin = 'upload'
