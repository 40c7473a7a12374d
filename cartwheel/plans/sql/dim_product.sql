SELECT product_id, category_id, name, price, brand,
       make_timestamp(valid_from_us) AS valid_from, make_timestamp(valid_to_us) AS valid_to,
       sku, is_current, price_changed
FROM dim_product
