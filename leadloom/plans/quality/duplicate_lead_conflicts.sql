-- Repeated CRM ids and the fields that take several values.
SELECT crm_id, count(*) AS copies, min(line_id) AS kept_line_id,
       [field FOR field IN [
           if(count(DISTINCT user_id) > 1, 'analytics_user_id', NULL),
           if(count(DISTINCT status) > 1, 'status', NULL),
           if(count(DISTINCT date) > 1, 'date', NULL),
           if(count(DISTINCT score) > 1, 'lead_score', NULL),
           if(count(DISTINCT product_interest) > 1, 'product_interest', NULL)
       ] IF field IS NOT NULL] AS conflicts,
       arg_min(score, line_id) AS kept_score, max(score) AS best_score
FROM checked_rows
WHERE origin = 'current' AND fault IS NULL
GROUP BY crm_id
HAVING count(*) > 1
