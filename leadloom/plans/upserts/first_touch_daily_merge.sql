-- Each user's first touch, and the distinct winners there were after each load date.
SELECT analytics_user_id, min(winner).date AS touch_date, min(winner).campaign AS campaign_name,
       first(load_date ORDER BY winner, load_date) AS set_on,
       count(DISTINCT winner) - 1 AS revisions
FROM (
    SELECT analytics_user_id, load_date,
           min({'date': date, 'campaign': campaign_name})
               OVER (PARTITION BY analytics_user_id ORDER BY load_date) AS winner
    FROM feed_rows
    WHERE analytics_user_id <> '' AND date <> '' AND campaign_name <> ''
)
GROUP BY analytics_user_id
