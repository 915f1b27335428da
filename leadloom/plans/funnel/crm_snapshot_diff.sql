-- The leads that differ between the last past snapshot and the current one.
WITH earlier AS (
    SELECT * FROM snapshot_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
),
later AS (
    SELECT * FROM checked_rows WHERE origin = 'current' AND crm_id <> ''
    QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY line_id) = 1
)
SELECT * FROM (
    SELECT crm_id,
           CASE WHEN earlier.line_id IS NULL THEN 'added'
                WHEN later.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           [cell FOR cell IN [
               if(earlier.user_id <> later.user_id, 'analytics_user_id', NULL),
               if(earlier.status <> later.status, 'status', NULL),
               if(earlier.date <> later.date, 'date', NULL),
               if(earlier.lead_score <> later.lead_score, 'lead_score', NULL),
               if(earlier.product_interest <> later.product_interest, 'product_interest', NULL)
           ] IF cell IS NOT NULL] AS changed_cells,
           earlier.status AS old_status, later.status AS new_status
    FROM earlier FULL JOIN later USING (crm_id)
)
WHERE change_type <> 'changed' OR len(changed_cells) > 0
