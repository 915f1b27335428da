-- Each lead's latest campaign in the 30 days up to its creation.
SELECT user_id AS analytics_user_id, crm_id, campaign_name, day AS touch_day,
       (lead_day - day)::INT AS days_before
FROM leads LEFT JOIN feed_rows
    ON feed_rows.analytics_user_id = user_id AND campaign_name <> ''
   AND lead_day - day BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day DESC, campaign_name) = 1
