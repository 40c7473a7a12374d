SELECT p.product_id, p.sku, p.name, p.brand, c.name AS category_name, p.price,
       make_timestamp(p.valid_from_us) AS valid_from, make_timestamp(p.valid_to_us) AS valid_to,
       p.is_current, p.price_changed
FROM dim_product p
LEFT JOIN dim_category c ON c.category_id = p.category_id
