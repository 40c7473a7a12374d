SELECT category_id, name, description FROM prior_categories
UNION ALL
SELECT c.category_id, c.name, CAST(NULL AS VARCHAR) AS description
FROM dim_category c
WHERE c.name NOT IN (SELECT name FROM prior_categories)
