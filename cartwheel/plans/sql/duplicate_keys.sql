SELECT 'flat_event_key' AS check,
       concat_ws('|', user_pseudo_id, CAST(event_timestamp AS VARCHAR), event_name) AS key_text, count(*) AS rows
FROM shop_events_flat
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
GROUP BY user_pseudo_id, event_timestamp, event_name
HAVING count(*) > 1
UNION ALL
SELECT 'dim_user.user_key', user_key, count(*) FROM dim_user GROUP BY user_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_page.url', url, count(*) FROM dim_page GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'dim_category.name', name, count(*) FROM dim_category GROUP BY name HAVING count(*) > 1
