-- The converted share of each cohort at each snapshot from its first on.
WITH members AS (
    SELECT min(snapshot_date) AS cohort_date,
           min(snapshot_date) FILTER (list_contains(converted_statuses, status)) AS converted_on
    FROM snapshot_rows, newest_rules
    GROUP BY crm_id
)
SELECT cohort_date, snapshot_date, count(*) AS cohort_size,
       count(*) FILTER (converted_on <= snapshot_date) AS converted,
       converted / cohort_size AS conversion_rate
FROM members JOIN snapshots ON snapshot_date >= cohort_date
WHERE converted_on IS DISTINCT FROM cohort_date
GROUP BY 1, 2
