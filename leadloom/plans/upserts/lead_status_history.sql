-- Runs of consecutive snapshots in which a lead has the same status.
SELECT crm_id, valid_from, snapshots.snapshot_date AS valid_to, status, length AS snapshots,
       valid_to IS NULL AS is_current
FROM (
    SELECT crm_id, status, min(snapshot_date) AS valid_from, max(snapshot_no) AS last_no,
           count(*) AS length
    FROM (SELECT *, snapshot_no - row_number()
                        OVER (PARTITION BY crm_id, status ORDER BY snapshot_no) AS run
          FROM snapshot_rows)
    GROUP BY crm_id, status, run
) LEFT JOIN snapshots ON snapshot_no = last_no + 1
