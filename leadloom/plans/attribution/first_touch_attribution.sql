-- Each lead's earliest campaign, and whether its user is in the feeds at all.
SELECT user_id AS analytics_user_id, crm_id,
       user_id IN (SELECT analytics_user_id FROM feed_rows) AS matched, campaign_name, touch_date
FROM leads LEFT JOIN first_touches USING (user_id)
