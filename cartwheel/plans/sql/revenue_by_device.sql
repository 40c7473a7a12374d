SELECT device_type, users, revenue, {{ratio:revenue|sum(revenue) OVER ()|100|6}} AS revenue_pct
FROM (
    SELECT d.device_type, count(DISTINCT s.user_id) AS users, CAST(sum(s.amount) AS DECIMAL(38, 6)) AS revenue
    FROM fact_sales s
    JOIN dim_device d ON d.device_id = s.device_id
    GROUP BY d.device_type
)
