SELECT 'event_params_present' AS check, CAST(1 - count(*) AS BIGINT) AS violations
FROM information_schema.columns WHERE table_name = 'shop_events' AND column_name = 'event_params'
UNION ALL SELECT 'dim_date.date', count(*) FILTER (WHERE date IS NULL) FROM dim_date
UNION ALL SELECT 'dim_user.user_key', count(*) FILTER (WHERE user_key IS NULL) FROM dim_user
UNION ALL SELECT 'dim_category.name', count(*) FILTER (WHERE name IS NULL) FROM dim_category
UNION ALL SELECT 'dim_product.valid_from', count(*) FILTER (WHERE valid_from_us IS NULL) FROM dim_product
