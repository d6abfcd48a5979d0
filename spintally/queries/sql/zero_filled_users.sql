-- The due user rows, all refreshed and with a score of 0.
-- uses: user_window_sums
SELECT COLUMNS('_id$'), DATE '2024-03-05' AS stamp_date, 0 * coalesce(COLUMNS('^(current_day_.*)'), 0) AS '\1',
       coalesce(COLUMNS('^(current_(week|month)_.*)'), 0) AS '\1', COLUMNS('^total_'), 0::DOUBLE AS wilson_score
FROM (SELECT COLUMNS('_id$|_day_|^total_') FROM station_track_user_rolling WHERE stamp_date <> DATE '2024-03-05')
NATURAL LEFT JOIN user_window_sums
