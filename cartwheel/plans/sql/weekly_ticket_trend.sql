SELECT
    year, week, avg_ticket, prev_ticket, moving_avg_3,
    CAST(avg_ticket - prev_ticket AS DECIMAL(38, 2)) AS delta,
    CASE WHEN prev_ticket > 0 THEN {{ratio:avg_ticket - prev_ticket|prev_ticket|100|2}} END AS delta_pct
FROM (
    SELECT
        year, week, avg_ticket,
        lag(avg_ticket) OVER (ORDER BY year, week) AS prev_ticket,
        {{ratio:sum(avg_ticket) OVER (ORDER BY year, week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)|count(avg_ticket) OVER (ORDER BY year, week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)|1|2}} AS moving_avg_3
    FROM (
        SELECT w.year, w.week, {{ratio:sum(t.total)|count(t.total)|1|6}} AS avg_ticket
        FROM (SELECT date_id, order_id, sum(amount) AS total FROM fact_sales GROUP BY date_id, order_id) t
        JOIN week_calendar w ON w.date_id = t.date_id
        GROUP BY w.year, w.week
    )
)
