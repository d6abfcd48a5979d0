-- uses: daily_rows
WITH stored AS (
    SELECT COLUMNS('_id$|_week_|_month_') FROM station_track_user_rolling WHERE stamp_date IS NOT NULL
), expected AS (
    SELECT COLUMNS('_id$'),
           sum(if(stamp_date - startdate BETWEEN 0 AND 6, COLUMNS('^(.*s)$'), 0))::BIGINT AS 'current_week_\1',
           sum(if(stamp_date - startdate BETWEEN 0 AND 29, COLUMNS('^(.*s)$'), 0))::BIGINT AS 'current_month_\1'
    FROM (SELECT COLUMNS('_id$'), stamp_date FROM station_track_user_rolling) NATURAL LEFT JOIN daily_rows
    GROUP BY ALL
)
SELECT *
FROM (FROM stored UNPIVOT INCLUDE NULLS (stored_value FOR counter_name IN (COLUMNS('^current_'))))
NATURAL JOIN (FROM expected UNPIVOT (expected_value FOR counter_name IN (COLUMNS('^current_'))))
WHERE stored_value IS DISTINCT FROM expected_value
