SELECT event_date, event_timestamp, event_name, user_pseudo_id, transaction_id, pos,
       item_id, item_name, item_brand, item_category, price, quantity, item_revenue
FROM stg_items
