SELECT CAST(avg(total) AS DOUBLE) AS avg_ticket FROM order_totals
