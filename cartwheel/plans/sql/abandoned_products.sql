SELECT a.product_id, p.name, a.added, COALESCE(b.purchased, 0) AS purchased, a.added - COALESCE(b.purchased, 0) AS abandoned
FROM (SELECT product_id, count(*) AS added FROM fact_events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY product_id) a
JOIN dim_product p ON p.product_id = a.product_id
LEFT JOIN (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS purchased FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) b
    ON b.product_id = a.product_id
WHERE a.added - COALESCE(b.purchased, 0) > 0
