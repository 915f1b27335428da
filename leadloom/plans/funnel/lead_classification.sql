-- Each lead's class under the newest rules.
SELECT user_id AS analytics_user_id, crm_id, status, score AS lead_score,
       class AS lead_classification
FROM leads
