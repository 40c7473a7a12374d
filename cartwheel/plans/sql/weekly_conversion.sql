SELECT year, week, visitors, buyers, {{ratio:buyers|visitors|100|0}} AS conversion_pct
FROM (
    SELECT
        COALESCE(v.year, b.year) AS year,
        COALESCE(v.week, b.week) AS week,
        COALESCE(v.visitors, 0) AS visitors,
        COALESCE(b.buyers, 0) AS buyers
    FROM (
        SELECT w.year, w.week, count(DISTINCT f.user_id) AS visitors
        FROM fact_events f
        JOIN week_calendar w ON w.date_id = f.date_id
        JOIN dim_user u ON u.user_id = f.user_id
        WHERE u.country IS NOT NULL
        GROUP BY w.year, w.week
    ) v
    FULL JOIN (
        SELECT w.year, w.week, count(DISTINCT s.user_id) AS buyers
        FROM fact_sales s
        JOIN week_calendar w ON w.date_id = s.date_id
        WHERE s.user_id IS NOT NULL
        GROUP BY w.year, w.week
    ) b ON v.year = b.year AND v.week = b.week
)
