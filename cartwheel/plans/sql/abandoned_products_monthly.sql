SELECT year, month, product_id, name, added, purchased, abandoned, rank, rank_delta FROM (
    SELECT *,
        CAST(lag(rank) OVER (PARTITION BY product_id ORDER BY year, month) - rank AS INTEGER) AS rank_delta
    FROM (
        SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY abandoned DESC) AS INTEGER) AS rank
        FROM (
            SELECT a.year, a.month, a.product_id, p.name, a.added, COALESCE(b.purchased, 0) AS purchased,
                   a.added - COALESCE(b.purchased, 0) AS abandoned
            FROM (
                SELECT t.year, t.month, f.product_id, count(*) AS added
                FROM fact_events f JOIN dim_date t ON t.date_id = f.date_id
                WHERE f.event_type = 'add_to_cart' AND f.product_id IS NOT NULL
                GROUP BY t.year, t.month, f.product_id
            ) a
            JOIN dim_product p ON p.product_id = a.product_id
            LEFT JOIN (
                SELECT t.year, t.month, s.product_id, CAST(sum(s.quantity) AS BIGINT) AS purchased
                FROM fact_sales s JOIN dim_date t ON t.date_id = s.date_id
                WHERE s.product_id IS NOT NULL
                GROUP BY t.year, t.month, s.product_id
            ) b ON b.year = a.year AND b.month = a.month AND b.product_id = a.product_id
        )
        WHERE abandoned > 0
    )
)
WHERE rank <= 10
