-- uses: user_window_sums
WITH marks AS (
    SELECT 1 AS step_no, 'refresh_users' AS step_name, 'station_track_user_rolling' AS target,
           stamp_date <> DATE '2024-03-05' AND count_rows IS NOT NULL AS hit
    FROM station_track_user_rolling LEFT JOIN user_window_sums USING (group_id, station_id, track_id, user_id)
    UNION ALL
    SELECT 2, 'refresh_tracks', 'station_track_rolling', stamp_date <> DATE '2024-03-05' AND known
    FROM station_track_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT group_id, station_id, track_id, true AS known FROM station_track_user_rolling)
    UNION ALL
    SELECT 3, 'score_tracks', 'station_track_rolling', known
    FROM station_track_rolling NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM track_rolling)
    UNION ALL
    SELECT 4, 'score_users', 'station_track_user_rolling', known
    FROM station_track_user_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM track_user_rolling)
)
SELECT step_no, step_name, true AS ok, count(*) AS table_rows, count(*) FILTER (hit) AS rows_updated,
       format('updated {} of {} rows of {}', rows_updated, table_rows, target) AS message
FROM marks GROUP BY step_no, step_name, target
