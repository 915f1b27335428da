-- Moves between the statuses of neighbouring snapshots.
SELECT snapshot_date, from_status, to_status, count(*) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_status) AS share
FROM (SELECT crm_id, snapshot_no + 1 AS snapshot_no, status AS from_status FROM snapshot_rows)
FULL JOIN (SELECT crm_id, snapshot_no, status AS to_status FROM snapshot_rows)
    USING (crm_id, snapshot_no)
JOIN snapshots USING (snapshot_no)
WHERE snapshots.snapshot_no > 1
GROUP BY 1, 2, 3
