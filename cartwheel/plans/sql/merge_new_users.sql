SELECT user_id, user_key, user_type, city, province, country, region, name, segment, address FROM prior_users
UNION ALL
SELECT {{key:user_pseudo_id}} AS user_id, user_pseudo_id AS user_key, 'anon' AS user_type,
       NULLIF(geo.city, '') AS city, NULLIF(geo.region, '') AS province, NULLIF(geo.country, '') AS country,
       NULLIF(geo.sub_continent, '') AS region,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS VARCHAR) AS address
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_name) AS rn
    FROM shop_events
    WHERE user_pseudo_id IS NOT NULL
      AND event_name IN ('add_to_cart', 'purchase', 'begin_checkout', 'session_start', 'first_visit', 'view_item')
)
WHERE rn = 1 AND user_pseudo_id NOT IN (SELECT user_key FROM prior_users)
