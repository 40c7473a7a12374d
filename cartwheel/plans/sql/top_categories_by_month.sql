SELECT * FROM (
    SELECT
        year, month, category_id, category_name, units_sold, revenue,
        CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank,
        {{ratio:revenue|sum(revenue) OVER (PARTITION BY month)|100|6}} AS revenue_pct
    FROM (
        SELECT d.year, d.month, c.category_id, c.name AS category_name,
               CAST(sum(s.quantity) AS BIGINT) AS units_sold, CAST(sum(s.amount) AS DECIMAL(38, 6)) AS revenue
        FROM fact_sales s
        JOIN dim_date d ON d.date_id = s.date_id
        JOIN dim_product p ON p.product_id = s.product_id
        JOIN dim_category c ON c.category_id = p.category_id
        GROUP BY d.year, d.month, c.category_id, c.name
    )
)
WHERE rank <= 5
