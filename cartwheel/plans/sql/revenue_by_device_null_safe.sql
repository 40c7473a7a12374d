SELECT device_type, users, revenue, {{ratio:revenue|sum(revenue) OVER ()|100|6}} AS revenue_pct
FROM (
    SELECT d.device_type, count(DISTINCT s.user_id) AS users, CAST(sum(s.amount) AS DECIMAL(38, 6)) AS revenue
    FROM fact_sales s
    JOIN dim_device d
        ON d.device_type IS NOT DISTINCT FROM s.n_device_type AND d.os IS NOT DISTINCT FROM s.n_os
        AND d.browser IS NOT DISTINCT FROM s.n_browser AND d.platform IS NOT DISTINCT FROM s.n_platform
        AND d.browser_major IS NOT DISTINCT FROM s.n_browser_major AND d.brand IS NOT DISTINCT FROM s.n_brand
        AND d.model IS NOT DISTINCT FROM s.n_model AND d.language IS NOT DISTINCT FROM s.n_language
    GROUP BY d.device_type
)
