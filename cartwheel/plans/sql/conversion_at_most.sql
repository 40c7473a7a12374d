SELECT * FROM (
    SELECT m.year, m.month, c.country, c.visitors, c.buyers, {{ratio:c.buyers|c.visitors|100|0}} AS conversion_pct
    FROM country_conversion c
    CROSS JOIN (SELECT DISTINCT year, month FROM dim_date) m
    WHERE c.visitors > 0
)
WHERE conversion_pct <= 30
