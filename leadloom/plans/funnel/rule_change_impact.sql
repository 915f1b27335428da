-- Leads by their class under each earlier version and under the newest.
SELECT earlier.rules_version, earlier.class AS old_class, leads.class AS new_class,
       count(*) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.rules_version, earlier.class) AS share
FROM classified_rows AS earlier JOIN leads USING (origin, line_id)
WHERE NOT earlier.is_newest
GROUP BY 1, 2, 3
