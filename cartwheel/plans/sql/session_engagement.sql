SELECT year, week, sessions, engaged_sessions,
       {{ratio:engaged_sessions|sessions|100|0}} AS engagement_pct,
       {{ratio:total_eng|sessions|1|0}} AS avg_engagement_msec
FROM (
    SELECT CAST(year(date_trunc('week', day)) AS INTEGER) AS year,
           CAST(weekofyear(date_trunc('week', day)) AS INTEGER) AS week,
           count(*) AS sessions,
           count(*) FILTER (WHERE engaged) AS engaged_sessions,
           sum(eng) AS total_eng
    FROM (
        SELECT user_pseudo_id, ga_session_id,
               min({'ts': ts, 'day': day}).day AS day,
               bool_or(COALESCE(session_engaged = '1', false)) AS engaged,
               sum(eng) AS eng
        FROM (
            SELECT user_pseudo_id, ga_session_id, event_timestamp AS ts, session_engaged,
                   CAST(TRY_STRPTIME(event_date, '%Y%m%d') AS DATE) AS day,
                   COALESCE(TRY_CAST(NULLIF(engagement_time_msec, '') AS BIGINT), 0) AS eng
            FROM shop_events_flat
            WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND regexp_full_match(event_date, '[0-9]{8}')
        )
        WHERE day IS NOT NULL
        GROUP BY user_pseudo_id, ga_session_id
    )
    GROUP BY 1, 2
)
