-- Star schema rebuilt in plain SQL from shop_events_flat: staged events, item rows,
-- the six dimensions and both facts. Dimension ids are the same MD5-derived keys the
-- Spark build uses; sale and event ids are row numbers here.
stg_events AS (
    SELECT
        event_date,
        CAST(event_timestamp AS BIGINT) AS event_timestamp,
        event_name,
        user_pseudo_id,
        NULLIF(platform, '') AS platform,
        NULLIF(page_title, '') AS page_title,
        NULLIF(page_location, '') AS page_location,
        NULLIF(source, '') AS source,
        COALESCE(TRY_CAST(NULLIF(engagement_time_msec, '') AS BIGINT), 0) AS engagement_time_msec,
        CASE
            WHEN transaction_id IS NULL OR trim(transaction_id) = '' THEN NULL
            WHEN regexp_full_match(transaction_id, '[0-9eE.+]+') AND TRY_CAST(transaction_id AS DECIMAL(38, 0)) IS NOT NULL
                THEN CAST(TRY_CAST(transaction_id AS DECIMAL(38, 0)) AS VARCHAR)
            ELSE transaction_id
        END AS transaction_id,
        NULLIF(device_category, '') AS d_category,
        NULLIF(device_mobile_brand_name, '') AS d_brand,
        NULLIF(device_mobile_model_name, '') AS d_model,
        NULLIF(device_operating_system, '') AS d_os,
        NULLIF(device_language, '') AS d_language,
        NULLIF(device_web_info_browser, '') AS d_browser,
        NULLIF(device_web_info_browser_version, '') AS d_browser_version,
        NULLIF(geo_sub_continent, '') AS g_sub_continent,
        NULLIF(geo_country, '') AS g_country,
        NULLIF(geo_region, '') AS g_region,
        NULLIF(geo_city, '') AS g_city,
        CASE
            WHEN starts_with(trim(items), '[') AND regexp_matches(items, '\]\s*$') AND json_valid(items)
                AND NOT regexp_matches(regexp_replace(items, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)')
                THEN json_extract(items, '$[*]')
        END AS item_list
    FROM shop_events_flat
),
stg_norm AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(TRY_STRPTIME(event_date, '%Y%m%d') AS DATE) END AS event_day,
        lower(regexp_replace(split_part(regexp_replace(page_location, '^https?://(www\.)?', ''), '?', 1), '(?s)(/+|\\.+)\z', '')) AS canon_url,
        d_category AS n_device_type,
        CASE WHEN d_os IN ('<Other>', 'Web') THEN NULL WHEN lower(d_os) = 'macintosh' THEN 'macOS' ELSE d_os END AS n_os,
        CASE WHEN d_browser = '<Other>' THEN NULL ELSE d_browser END AS n_browser,
        platform AS n_platform,
        NULLIF(split_part(d_browser_version, '.', 1), '') AS n_browser_major,
        CASE WHEN d_brand = '<Other>' THEN NULL ELSE d_brand END AS n_brand,
        CASE WHEN d_model IN ('<Other>', 'Chrome', 'Safari', 'Edge', 'Firefox') THEN NULL ELSE d_model END AS n_model,
        CASE WHEN d_language = '<Other>' THEN NULL ELSE left(lower(d_language), 2) END AS n_language
    FROM stg_events
),
stg_norm_dated AS (
    SELECT *, CASE WHEN event_day IS NOT NULL THEN CAST(event_date AS INTEGER) END AS date_id FROM stg_norm
),
stg_items AS (
    SELECT
        s.*,
        CAST(x.pos AS INTEGER) AS pos,
        json_extract_string(x.elem, '$.item_id') AS item_id,
        json_extract_string(x.elem, '$.item_name') AS item_name,
        json_extract_string(x.elem, '$.item_brand') AS item_brand,
        json_extract_string(x.elem, '$.item_category') AS item_category,
        TRY_CAST(json_extract_string(x.elem, '$.price') AS DECIMAL(18, 6)) AS price,
        TRY_CAST(json_extract_string(x.elem, '$.quantity') AS DECIMAL(18, 6)) AS quantity,
        TRY_CAST(json_extract_string(x.elem, '$.item_revenue') AS DECIMAL(18, 6)) AS item_revenue
    FROM stg_norm_dated s,
        LATERAL (SELECT unnest(range(len(s.item_list))) AS pos, unnest(s.item_list) AS elem) x
    WHERE s.item_list IS NOT NULL AND len(s.item_list) > 0
),
dim_date AS (
    SELECT
        date_id,
        event_day AS date,
        CAST(day(event_day) AS INTEGER) AS day,
        CAST(month(event_day) AS INTEGER) AS month,
        CAST(year(event_day) AS INTEGER) AS year,
        CAST(day(event_day) AS INTEGER) AS day_of_month,
        CAST(dayofweek(event_day) AS INTEGER) AS day_of_week,
        CAST(weekofyear(event_day) AS INTEGER) AS iso_week,
        CAST(month(event_day) AS INTEGER) AS month_number,
        CAST((month(event_day) - 1) // 4 + 1 AS INTEGER) AS four_month_period,
        dayofweek(event_day) IN (0, 6) AS is_weekend
    FROM (SELECT DISTINCT date_id, event_day FROM stg_norm_dated WHERE event_day IS NOT NULL)
),
week_calendar AS (
    SELECT
        date_id,
        CAST(year(date_trunc('week', date)) AS INTEGER) AS year,
        CAST(weekofyear(date_trunc('week', date)) AS INTEGER) AS week
    FROM dim_date
),
user_first AS (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_name) AS rn
    FROM stg_norm_dated
    WHERE user_pseudo_id IS NOT NULL
),
dim_user AS (
    SELECT
        {{key:user_pseudo_id}} AS user_id,
        user_pseudo_id AS user_key,
        'anon' AS user_type,
        g_city AS city,
        g_region AS province,
        g_country AS country,
        g_sub_continent AS region
    FROM user_first
    WHERE rn = 1
),
dim_device AS (
    SELECT
        {{key:n_device_type|n_os|n_browser|n_platform|n_browser_major|n_brand|n_model|n_language}} AS device_id,
        n_device_type AS device_type, n_os AS os, n_browser AS browser, n_platform AS platform,
        n_browser_major AS browser_major, n_brand AS brand, n_model AS model, n_language AS language
    FROM (
        SELECT DISTINCT n_device_type, n_os, n_browser, n_platform, n_browser_major, n_brand, n_model, n_language
        FROM stg_norm_dated
    )
),
dim_category AS (
    SELECT {{key:name}} AS category_id, name
    FROM (SELECT DISTINCT item_category AS name FROM stg_items WHERE item_category IS NOT NULL AND item_category <> '')
),
price_points AS (
    SELECT item_id AS sku, event_timestamp AS ts, price, item_name AS name, item_brand AS brand, item_category AS category_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY item_id, event_timestamp
            ORDER BY price, item_name NULLS LAST, item_brand NULLS LAST, item_category NULLS LAST
        ) AS rn
        FROM stg_items
        WHERE price IS NOT NULL
    )
    WHERE rn = 1
),
price_starts AS (
    SELECT * FROM (
        SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY ts) AS prev_price FROM price_points
    )
    WHERE prev_price IS DISTINCT FROM price
),
price_versions AS (
    SELECT
        *,
        lead(ts) OVER (PARTITION BY sku ORDER BY ts) AS next_ts,
        row_number() OVER (PARTITION BY sku ORDER BY ts) AS version_no
    FROM price_starts
),
dim_product AS (
    SELECT
        {{key:v.sku|v.ts}} AS product_id,
        c.category_id,
        v.name,
        v.price,
        v.brand,
        v.ts AS valid_from_us,
        v.next_ts - 1 AS valid_to_us,
        v.sku,
        v.next_ts IS NULL AS is_current,
        v.version_no > 1 AS price_changed
    FROM price_versions v
    LEFT JOIN dim_category c ON c.name = v.category_name
),
page_titles AS (
    SELECT canon_url AS url, page_title AS title, count(*) AS n
    FROM stg_norm_dated
    WHERE page_location IS NOT NULL AND page_title IS NOT NULL
    GROUP BY 1, 2
),
dim_page AS (
    SELECT {{key:u.url}} AS page_id, t.title, u.url
    FROM (SELECT DISTINCT canon_url AS url FROM stg_norm_dated WHERE page_location IS NOT NULL) u
    LEFT JOIN (
        SELECT url, title FROM (
            SELECT *, row_number() OVER (PARTITION BY url ORDER BY n DESC, title) AS rn FROM page_titles
        ) WHERE rn = 1
    ) t ON t.url = u.url
),
sale_rows AS (
    SELECT *, row_number() OVER () AS sale_id
    FROM stg_items
    WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
),
fact_sales AS (
    SELECT
        s.sale_id,
        d.device_id,
        s.date_id,
        p.product_id,
        u.user_id,
        s.transaction_id AS order_id,
        CAST(round(s.quantity) AS BIGINT) AS quantity,
        CAST(COALESCE(s.item_revenue, s.price) AS DECIMAL(18, 6)) AS amount,
        s.n_device_type, s.n_os, s.n_browser, s.n_platform, s.n_browser_major, s.n_brand, s.n_model, s.n_language
    FROM sale_rows s
    LEFT JOIN dim_device d
        ON d.device_type = s.n_device_type AND d.os = s.n_os AND d.browser = s.n_browser AND d.platform = s.n_platform
        AND d.browser_major = s.n_browser_major AND d.brand = s.n_brand AND d.model = s.n_model AND d.language = s.n_language
    LEFT JOIN dim_user u ON u.user_key = s.user_pseudo_id
    LEFT JOIN dim_product p ON p.sku = s.item_id AND p.is_current
),
sale_skus AS (
    SELECT f.order_id, p.sku, f.sale_id
    FROM fact_sales f
    JOIN dim_product p ON p.product_id = f.product_id
),
purchase_candidates AS (
    SELECT i.user_pseudo_id AS c_user, i.item_id AS c_sku, i.event_timestamp AS c_ts, min(k.sale_id) AS c_sale_id
    FROM stg_items i
    JOIN sale_skus k ON k.order_id = i.transaction_id AND k.sku = i.item_id
    WHERE i.event_name = 'purchase' AND i.user_pseudo_id IS NOT NULL AND i.item_id IS NOT NULL
    GROUP BY 1, 2, 3
),
item_rows AS (
    SELECT *, row_number() OVER () AS rid FROM stg_items
),
next_purchase AS (
    SELECT
        i.rid,
        CASE WHEN c.c_ts <= i.event_timestamp + 604800000000 THEN c.c_ts END AS purchase_timestamp,
        CASE WHEN c.c_ts <= i.event_timestamp + 604800000000 THEN c.c_sale_id END AS link_sale_id
    FROM item_rows i
    ASOF LEFT JOIN purchase_candidates c
        ON i.user_pseudo_id = c.c_user AND i.item_id = c.c_sku AND c.c_ts >= i.event_timestamp
),
fact_events AS (
    SELECT
        row_number() OVER () AS event_id,
        COALESCE(k.sale_id, l.link_sale_id) AS sale_id,
        d.device_id,
        i.date_id,
        pg.page_id,
        pv.product_id,
        u.user_id,
        i.event_name AS event_type,
        CAST(1 AS BIGINT) AS quantity
    FROM item_rows i
    JOIN next_purchase l ON l.rid = i.rid
    LEFT JOIN sale_skus k ON k.order_id = i.transaction_id AND k.sku = i.item_id
    LEFT JOIN dim_device d
        ON d.device_type = i.n_device_type AND d.os = i.n_os AND d.browser = i.n_browser AND d.platform = i.n_platform
        AND d.browser_major = i.n_browser_major AND d.brand = i.n_brand AND d.model = i.n_model AND d.language = i.n_language
    LEFT JOIN dim_user u ON u.user_key = i.user_pseudo_id
    LEFT JOIN dim_page pg ON pg.url = i.canon_url
    LEFT JOIN dim_product pv
        ON pv.sku = i.item_id AND pv.valid_from_us <= i.event_timestamp
        AND (pv.valid_to_us IS NULL OR i.event_timestamp <= pv.valid_to_us)
),
order_totals AS (
    SELECT order_id, sum(amount) AS total FROM fact_sales GROUP BY order_id
),
buyers AS (
    SELECT DISTINCT user_id FROM fact_sales WHERE user_id IS NOT NULL
),
checkouts AS (
    SELECT f.*, w.year, w.week, d.device_type
    FROM fact_events f
    LEFT JOIN week_calendar w ON w.date_id = f.date_id
    LEFT JOIN dim_device d ON d.device_id = f.device_id
    WHERE f.event_type = 'begin_checkout'
),
country_conversion AS (
    SELECT u.country, count(*) AS visitors, count(b.user_id) AS buyers
    FROM dim_user u
    LEFT JOIN buyers b ON b.user_id = u.user_id
    WHERE u.country IS NOT NULL
    GROUP BY u.country
)
