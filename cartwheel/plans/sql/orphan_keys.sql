SELECT 'fact_sales.user_id' AS reference, user_id AS value, count(*) AS rows
FROM fact_sales WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_user)
GROUP BY user_id
UNION ALL
SELECT 'fact_events.page_id', page_id, count(*)
FROM fact_events WHERE page_id IS NOT NULL AND page_id NOT IN (SELECT page_id FROM dim_page)
GROUP BY page_id
