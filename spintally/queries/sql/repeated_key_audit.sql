WITH keyed AS (
    SELECT 'station_track_user_counts' AS table_name,
           concat_ws('|', *COLUMNS('_id$'), date_type, startdate) AS key_text, t::VARCHAR AS whole
    FROM station_track_user_counts t WHERE COLUMNS('_id$|date') IS NOT NULL
    UNION ALL
    SELECT 'station_track_user_rolling', concat_ws('|', *COLUMNS('_id$')), t::VARCHAR
    FROM station_track_user_rolling t
    UNION ALL
    SELECT 'station_track_rolling', concat_ws('|', *COLUMNS('_id$')), t::VARCHAR FROM station_track_rolling t
    UNION ALL
    SELECT 'track_rolling', concat_ws('|', *COLUMNS('_id$')), t::VARCHAR FROM track_rolling t
    UNION ALL
    SELECT 'track_user_rolling', concat_ws('|', *COLUMNS('_id$')), t::VARCHAR FROM track_user_rolling t
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM keyed GROUP BY ALL HAVING count(*) > 1
