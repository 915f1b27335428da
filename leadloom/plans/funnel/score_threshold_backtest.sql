-- For each threshold, the first snapshot's qualified leads and their later conversions.
WITH start AS (SELECT min(snapshot_date) AS first_date FROM snapshots),
candidates AS (
    SELECT score, crm_id IN (SELECT crm_id FROM checked_rows, newest_rules, start
                             WHERE snapshot_date > first_date
                               AND list_contains(converted_statuses, status)) AS converts
    FROM screened_rows, newest_rules, start
    WHERE snapshot_date = first_date AND reason IS NULL AND crm_id <> ''
      AND list_contains(qualified_statuses, status)
      AND NOT list_contains(converted_statuses, status)
)
SELECT threshold::INT AS threshold, count(score) AS qualified,
       count(*) FILTER (converts) AS converted, converted / nullif(qualified, 0) AS hit_rate,
       converted / (SELECT nullif(count(*), 0) FROM candidates WHERE converts) AS recall
FROM generate_series(0, 100, 5) AS thresholds(threshold)
LEFT JOIN candidates ON score >= threshold
GROUP BY thresholds.threshold
