SELECT device_type, checkout_users, purchased_users, abandoned_users,
       {{ratio:abandoned_users|checkout_users|100|0}} AS abandonment_pct
FROM (
    SELECT device_type, 
        count(DISTINCT user_id) AS checkout_users,
        count(DISTINCT CASE WHEN sale_id IS NOT NULL THEN user_id END) AS purchased_users,
        count(DISTINCT CASE WHEN sale_id IS NULL THEN user_id END) AS abandoned_users
    FROM checkouts
    WHERE device_id IS NOT NULL
    GROUP BY device_type
)
