-- The due track rows, all refreshed from the due user rows and with a score of 0.
-- uses: zero_filled_users
WITH sums AS (
    SELECT group_id, station_id, track_id,
           sum(COLUMNS('^(current_(week|month)_.*)'))::BIGINT AS '\1',
           sum(if(COLUMNS('^(current_(week|month)_)plays') > 0, 1, 0))::BIGINT AS '\1users',
           sum(if(COLUMNS('^(current_(week|month)_(skip|like|dislike|share))s') > 0, 1, 0))::BIGINT AS '\1users'
    FROM zero_filled_users GROUP BY ALL
)
SELECT COLUMNS('_id$'), DATE '2024-03-05' AS stamp_date, 0 * coalesce(COLUMNS('^(current_day_.*)'), 0) AS '\1',
       coalesce(COLUMNS('^(current_week_.*)'), 0) AS '\1', coalesce(COLUMNS('^(current_month_.*)'), 0) AS '\1',
       COLUMNS('^total_'), 0::DOUBLE AS wilson_score
FROM (SELECT COLUMNS('_id$|_day_|^total_') FROM station_track_rolling WHERE stamp_date <> DATE '2024-03-05')
NATURAL LEFT JOIN sums
