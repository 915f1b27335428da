-- The unbroken runs of blocked snapshots that end in the latest one.
WITH weekly AS (
    SELECT crm_id, snapshot_date, snapshot_no, bool_and(fault IS NOT NULL) AS blocked,
           first(fault ORDER BY line_id) AS reason
    FROM checked_rows JOIN snapshots USING (snapshot_date)
    WHERE origin = 'history' AND crm_id <> ''
    GROUP BY ALL
)
SELECT crm_id, arg_max(reason, snapshot_no) AS reason, count(*) AS snapshots_blocked,
       min(snapshot_date) AS blocked_since,
       (SELECT max(w.snapshot_date) FROM weekly AS w
        WHERE w.crm_id = runs.crm_id AND NOT w.blocked) AS last_valid
FROM (SELECT *, snapshot_no - row_number() OVER (PARTITION BY crm_id ORDER BY snapshot_no) AS run
      FROM weekly WHERE blocked) AS runs
GROUP BY crm_id, run
HAVING max(snapshot_no) = (SELECT count(*) FROM snapshots)
