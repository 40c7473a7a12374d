SELECT page_id, title, url, CAST(NULL AS VARCHAR) AS page_type, CAST(NULL AS BIGINT) AS section_id, CAST(NULL AS VARCHAR) AS section_name
FROM dim_page
