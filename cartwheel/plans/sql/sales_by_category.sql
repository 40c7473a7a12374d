SELECT c.category_id, c.name AS category_name, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
       CAST(sum(s.amount) AS DECIMAL(38, 6)) AS revenue
FROM fact_sales s
JOIN dim_product p ON p.product_id = s.product_id
JOIN dim_category c ON c.category_id = p.category_id
GROUP BY c.category_id, c.name
