SELECT s.source, {{ratio:sum(t.total)|count(t.total)|1|6}} AS avg_ticket
FROM order_totals t
JOIN (SELECT DISTINCT transaction_id, source FROM stg_events WHERE transaction_id IS NOT NULL) s
    ON s.transaction_id = t.order_id
GROUP BY s.source
