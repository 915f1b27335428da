-- What became of each current CRM row, and which line won over it.
SELECT line_id,
       coalesce(reason, if(line_id > first_of_user, 'shadowed_user', 'loaded')) AS outcome,
       CASE outcome WHEN 'duplicate_crm_id' THEN first_line_id
                    WHEN 'shadowed_user' THEN first_of_user END AS winner_line_id
FROM (
    SELECT *, min(line_id) FILTER (reason IS NULL) OVER (PARTITION BY user_id) AS first_of_user
    FROM screened_rows WHERE origin = 'current'
)
