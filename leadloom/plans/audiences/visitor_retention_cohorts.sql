-- Active users per cohort and week since its first.
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM (
    SELECT *, count(DISTINCT analytics_user_id) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT *, min(week) OVER (PARTITION BY analytics_user_id) AS cohort_week
        FROM (SELECT DISTINCT analytics_user_id, date_trunc('week', day)::DATE AS week
              FROM feed_rows WHERE analytics_user_id <> '' AND day IS NOT NULL)
    )
)
GROUP BY 1, 2, 3
