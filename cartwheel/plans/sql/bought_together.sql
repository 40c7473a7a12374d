SELECT product_a, product_b, count(*) AS orders_together
FROM (
    SELECT DISTINCT a.order_id, least(pa.name, pb.name) AS product_a, greatest(pa.name, pb.name) AS product_b
    FROM (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL) a
    JOIN (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL) b
        ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN dim_product pa ON pa.product_id = a.product_id
    JOIN dim_product pb ON pb.product_id = b.product_id
)
GROUP BY product_a, product_b
ORDER BY orders_together DESC, product_a, product_b
LIMIT 20
