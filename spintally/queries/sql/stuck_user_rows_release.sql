-- uses: user_window_sums
WITH stuck AS (
    SELECT COLUMNS('_id$|_day_'), 'no_stamp' AS reason FROM station_track_user_rolling WHERE stamp_date IS NULL
    UNION ALL
    SELECT COLUMNS('_id$|_day_'), 'frozen'
    FROM (FROM station_track_user_rolling ANTI JOIN user_window_sums USING (group_id, station_id, track_id, user_id))
    WHERE stamp_date < DATE '2024-03-05' AND [*COLUMNS('^current_')] IS DISTINCT FROM repeat([0], 15)
)
SELECT COLUMNS('_id$'), DATE '2024-03-05' AS stamp_date, 0 * coalesce(COLUMNS('^(current_day_.*)'), 0) AS '\1',
       coalesce(COLUMNS('^(current_(week|month)_.*)'), 0) AS '\1', reason
FROM stuck NATURAL LEFT JOIN user_window_sums
