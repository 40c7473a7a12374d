SELECT source, visitors, buyers, {{ratio:buyers|visitors|100|0}} AS conversion_pct
FROM (
    SELECT
        v.source,
        count(*) AS visitors,
        count(CASE WHEN k.user_key IS NOT NULL AND v.source IS NOT NULL THEN 1 END) AS buyers
    FROM (SELECT DISTINCT user_pseudo_id, source FROM stg_events WHERE user_pseudo_id IS NOT NULL) v
    LEFT JOIN (SELECT DISTINCT u.user_key FROM buyers b JOIN dim_user u ON u.user_id = b.user_id) k
        ON k.user_key = v.user_pseudo_id
    GROUP BY v.source
)
