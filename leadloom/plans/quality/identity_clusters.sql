-- The transitive closure of sharing a user id that is not a shared login.
WITH RECURSIVE links AS (
    SELECT DISTINCT crm_id, user_id FROM checked_rows
    WHERE origin IN ('current', 'history') AND crm_id <> ''
),
personal AS (
    SELECT * FROM links WHERE user_id <> '' QUALIFY count(*) OVER (PARTITION BY user_id) <= 20
),
reachable(crm_id, other) AS (
    SELECT crm_id, crm_id FROM links
    UNION
    SELECT reachable.crm_id, far.crm_id
    FROM reachable
    JOIN personal AS near ON near.crm_id = other
    JOIN personal AS far ON far.user_id = near.user_id
)
SELECT crm_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY crm_id
