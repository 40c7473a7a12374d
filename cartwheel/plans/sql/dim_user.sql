SELECT user_id, user_key, user_type, city, province, country, region,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS VARCHAR) AS address
FROM dim_user
