-- The accepted leads, each replaced by its latest usable correction.
WITH base AS (SELECT * FROM screened_rows WHERE origin = 'current' AND reason IS NULL)
SELECT crm_id, user_id AS analytics_user_id, status, date, score AS lead_score,
       nullif(product_interest, '') AS product_interest, action, correction_id
FROM (
    SELECT *, 'kept' AS action FROM base
    WHERE crm_id NOT IN (SELECT crm_id FROM latest_corrections)
    UNION ALL BY NAME
    SELECT *, if(crm_id IN (SELECT crm_id FROM base), 'updated', 'inserted') AS action
    FROM latest_corrections
)
