SELECT user_pseudo_id, event_timestamp, event_name, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants
FROM (SELECT *, count(*) AS copies FROM shop_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL)
GROUP BY user_pseudo_id, event_timestamp, event_name
HAVING sum(copies) > 1
