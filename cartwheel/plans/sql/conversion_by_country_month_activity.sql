SELECT year, month, country, visitors, buyers, {{ratio:buyers|visitors|100|0}} AS conversion_pct
FROM (
    SELECT a.year, a.month, u.country, count(*) AS visitors, count(b.user_id) AS buyers
    FROM (
        SELECT DISTINCT d.year, d.month, f.user_id
        FROM fact_events f JOIN dim_date d ON d.date_id = f.date_id
        WHERE f.user_id IS NOT NULL
    ) a
    JOIN dim_user u ON u.user_id = a.user_id AND u.country IS NOT NULL
    LEFT JOIN (
        SELECT DISTINCT d.year, d.month, s.user_id
        FROM fact_sales s JOIN dim_date d ON d.date_id = s.date_id
        WHERE s.user_id IS NOT NULL
    ) b ON b.year = a.year AND b.month = a.month AND b.user_id = a.user_id
    GROUP BY a.year, a.month, u.country
)
