-- The five largest campaigns of each account and week.
SELECT folder_account, week_start,
       (row_number() OVER (account_week ORDER BY sessions DESC, campaign_name))::INT AS place,
       campaign_name, sessions, sessions / sum(sessions) OVER account_week AS share
FROM (SELECT folder_account, date_trunc('week', day)::DATE AS week_start, campaign_name,
             sum(sessions)::BIGINT AS sessions
      FROM feed_rows WHERE campaign_name <> '' AND day IS NOT NULL GROUP BY ALL)
WHERE sessions > 0
WINDOW account_week AS (PARTITION BY folder_account, week_start)
QUALIFY place <= 5
