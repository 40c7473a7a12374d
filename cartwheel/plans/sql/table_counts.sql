SELECT 'shop_events_flat' AS table_name, count(*) AS rows, 68 AS columns FROM shop_events_flat
UNION ALL SELECT 'dim_date', count(*), 11 FROM dim_date
UNION ALL SELECT 'dim_user', count(*), 10 FROM dim_user
UNION ALL SELECT 'dim_device', count(*), 10 FROM dim_device
UNION ALL SELECT 'dim_category', count(*), 3 FROM dim_category
UNION ALL SELECT 'dim_product', count(*), 10 FROM dim_product
UNION ALL SELECT 'dim_page', count(*), 6 FROM dim_page
UNION ALL SELECT 'fact_sales', count(*), 10 FROM fact_sales
UNION ALL SELECT 'fact_events', count(*), 9 FROM fact_events
