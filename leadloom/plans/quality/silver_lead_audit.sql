-- Every check that each current CRM row fails.
SELECT line_id, crm_id, [code FOR code IN [
           if(user_id = '', 'missing_analytics_user_id', NULL),
           if(score IS NULL, 'invalid_lead_score', NULL),
           if(score NOT BETWEEN 0 AND 100, 'score_out_of_range', NULL),
           if(crm_id = '', 'missing_crm_id', NULL),
           if(crm_id <> '' AND copies > 1, 'repeated_crm_id', NULL),
           if(lead_day IS NULL, 'invalid_date', NULL),
           if(status_is_listed, NULL, 'unlisted_status'),
           if(product_interest = '' OR product_is_known, NULL, 'unknown_product'),
           if(user_id = '' OR user_is_known, NULL, 'not_in_analytics')
       ] IF code IS NOT NULL] AS errors,
       len(errors) = 0 AS is_clean
FROM (
    SELECT checked_rows.*, count(*) OVER (PARTITION BY crm_id) AS copies,
           list_contains(converted_statuses || qualified_statuses || nurturing_statuses, status)
               AS status_is_listed,
           product_interest IN (SELECT product FROM campaigns) AS product_is_known,
           user_id IN (SELECT analytics_user_id FROM feed_rows) AS user_is_known
    FROM checked_rows, newest_rules
    WHERE origin = 'current'
)
