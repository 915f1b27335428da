-- What later corrections make of each row that failed validation.
SELECT line_id, crm_id, reason, outcome,
       if(outcome = 'recovered', user_id, NULL) AS analytics_user_id,
       if(outcome = 'recovered', score, NULL) AS lead_score
FROM (
    SELECT dead.line_id, crm_id, dead.fault AS reason, repair.user_id, repair.score,
           CASE WHEN crm_id = '' THEN 'no_crm_id'
                WHEN dead.first_line_id IS NOT NULL THEN 'already_loaded'
                WHEN repair.correction_id IS NOT NULL THEN 'recovered'
                ELSE 'open' END AS outcome
    FROM screened_rows AS dead LEFT JOIN latest_corrections AS repair USING (crm_id)
    WHERE dead.origin = 'current' AND dead.fault IS NOT NULL
)
