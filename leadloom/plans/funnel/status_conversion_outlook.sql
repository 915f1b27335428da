-- The chance of reaching a converted status, one weekly step after another.
WITH RECURSIVE shares AS (
    SELECT earlier.status, later.status AS target,
           list_contains(converted_statuses, later.status) AS converts,
           (sum(count(*)) OVER (PARTITION BY earlier.status))::BIGINT AS moves,
           count(*) / moves AS share
    FROM snapshot_rows AS earlier
    JOIN snapshot_rows AS later
        ON later.crm_id = earlier.crm_id AND later.snapshot_no = earlier.snapshot_no + 1
    CROSS JOIN newest_rules
    WHERE NOT list_contains(converted_statuses, earlier.status)
    GROUP BY 1, 2, 3
),
outlook(status, weeks, moves, probability) AS (
    SELECT DISTINCT status, 0, moves, 0::DOUBLE FROM shares
    UNION ALL
    SELECT own.status, own.weeks + 1, own.moves,
           sum(share * if(converts, 1, coalesce(onward.probability, 0)))
    FROM outlook AS own
    JOIN shares ON shares.status = own.status
    LEFT JOIN outlook AS onward ON onward.status = target
    WHERE own.weeks < 12
    GROUP BY own.status, own.weeks, own.moves
)
SELECT * FROM outlook WHERE weeks > 0
