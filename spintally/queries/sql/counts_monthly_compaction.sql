SELECT COLUMNS('_id$'), 'M' AS date_type, first_day AS startdate,
       coalesce(sum(COLUMNS('^(.*_count)$')), 0)::BIGINT AS '\1', count(*) AS rows_replaced
FROM (
    SELECT *, date_type = 'D' AS is_day, if(is_day, date_trunc('month', startdate)::DATE, startdate) AS first_day
    FROM station_track_user_counts
    WHERE COLUMNS('_id$') IS NOT NULL AND date_type IN ('D', 'M') AND startdate < DATE '2024-01-01'
)
GROUP BY ALL HAVING bool_or(is_day)
