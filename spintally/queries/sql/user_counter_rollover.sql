-- uses: user_window_sums
WITH refreshed AS (
    SELECT * EXCLUDE (count_rows, last_date)
    FROM (
        SELECT COLUMNS('_id$|^total_|^wilson_'), DATE '2024-03-05' AS stamp_date,
               0 * coalesce(COLUMNS('^(current_day_.*)'), 0) AS '\1'
        FROM station_track_user_rolling WHERE stamp_date <> DATE '2024-03-05'
    ) NATURAL JOIN user_window_sums
)
SELECT * FROM station_track_user_rolling ANTI JOIN refreshed USING (group_id, station_id, track_id, user_id)
UNION ALL BY NAME
SELECT * FROM refreshed
