SELECT category_id, name, CAST(NULL AS VARCHAR) AS description FROM dim_category
