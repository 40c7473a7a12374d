SELECT year, week, viewers, carters, checkouts, buyers,
       {{ratio:carters|viewers|100|0}} AS cart_pct,
       {{ratio:checkouts|carters|100|0}} AS checkout_pct,
       {{ratio:buyers|checkouts|100|0}} AS purchase_pct
FROM (
    SELECT w.year, w.week,
           count(DISTINCT CASE WHEN s.event_name = 'view_item' THEN s.user_pseudo_id END) AS viewers,
           count(DISTINCT CASE WHEN s.event_name = 'add_to_cart' THEN s.user_pseudo_id END) AS carters,
           count(DISTINCT CASE WHEN s.event_name = 'begin_checkout' THEN s.user_pseudo_id END) AS checkouts,
           count(DISTINCT CASE WHEN s.event_name = 'purchase' THEN s.user_pseudo_id END) AS buyers
    FROM stg_norm_dated s
    JOIN week_calendar w ON w.date_id = s.date_id
    WHERE s.user_pseudo_id IS NOT NULL
      AND s.event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
    GROUP BY w.year, w.week
)
