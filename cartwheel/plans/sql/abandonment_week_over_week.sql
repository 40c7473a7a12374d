SELECT
    year, week,
    checkout_users - lag(checkout_users) OVER w AS delta_checkout,
    purchased_users - lag(purchased_users) OVER w AS delta_purchased,
    abandoned_users - lag(abandoned_users) OVER w AS delta_abandoned,
    CAST(abandonment_pct - lag(abandonment_pct) OVER w AS DECIMAL(38, 2)) AS delta_abandonment_pct
FROM (
    SELECT year, week, checkout_users, purchased_users, abandoned_users,
           {{ratio:abandoned_users|checkout_users|100|0}} AS abandonment_pct
    FROM (
        SELECT year, week,
            count(DISTINCT user_id) AS checkout_users,
            count(DISTINCT CASE WHEN sale_id IS NOT NULL THEN user_id END) AS purchased_users,
            count(DISTINCT CASE WHEN sale_id IS NULL THEN user_id END) AS abandoned_users
        FROM checkouts
        WHERE year IS NOT NULL
        GROUP BY year, week
    )
)
WINDOW w AS (ORDER BY year, week)
