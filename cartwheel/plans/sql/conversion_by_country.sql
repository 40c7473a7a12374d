SELECT country, visitors, buyers, buyers AS total_sales, {{ratio:buyers|visitors|100|0}} AS conversion_pct
FROM country_conversion
