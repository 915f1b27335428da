-- Leads per snapshot and class, under the rules in force.
WITH in_force AS (
    SELECT snapshot_date, last(rules_version ORDER BY valid_from, rules_version) AS rules_version
    FROM snapshots JOIN lead_rules ON valid_from <= snapshot_date
    GROUP BY snapshot_date
)
SELECT snapshot_date, class AS lead_classification, rules_version, count(line_id) AS leads,
       count(line_id) - lag(count(line_id))
           OVER (PARTITION BY class ORDER BY snapshot_date) AS weekly_change
FROM in_force
CROSS JOIN (VALUES ('CONVERTED'), ('QUALIFIED'), ('NURTURING'), ('COLD')) AS classes(class)
LEFT JOIN (SELECT * FROM classified_rows WHERE origin = 'history' AND is_lead)
    USING (snapshot_date, rules_version, class)
GROUP BY 1, 2, 3
