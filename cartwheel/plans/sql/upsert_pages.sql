SELECT s.page_id, COALESCE(n.title, s.page_title) AS page_title, s.url, s.page_type, s.section_id, s.section_name
FROM prior_pages s
LEFT JOIN dim_page n ON n.url = s.url
UNION ALL
SELECT n.page_id, n.title AS page_title, n.url, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM dim_page n
WHERE n.url NOT IN (SELECT url FROM prior_pages)
