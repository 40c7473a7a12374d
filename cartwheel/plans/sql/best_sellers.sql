SELECT p.product_id, p.sku, make_timestamp(p.valid_from_us) AS valid_from, p.name AS product_name, u.units_sold
FROM (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
) u
JOIN dim_product p ON p.product_id = u.product_id
ORDER BY u.units_sold DESC NULLS FIRST, p.product_id
LIMIT 50
