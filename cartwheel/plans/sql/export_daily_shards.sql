SELECT event_date, count(*) AS rows, count(DISTINCT user_pseudo_id) AS users
FROM shop_events
GROUP BY event_date
