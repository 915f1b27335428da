-- The users that each two listed campaigns share.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_name) AS users
    FROM (SELECT DISTINCT campaign_name, analytics_user_id
          FROM feed_rows JOIN campaigns USING (campaign_name) WHERE analytics_user_id <> '')
)
SELECT a.campaign_name AS campaign_a, b.campaign_name AS campaign_b,
       a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b USING (analytics_user_id)
WHERE a.campaign_name < b.campaign_name
GROUP BY 1, 2, 3, 4
