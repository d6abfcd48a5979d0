WITH sums AS (
    SELECT group_id, station_id, track_id,
           sum(COLUMNS('^(current_(week|month)_.*)'))::BIGINT AS '\1',
           sum(if(COLUMNS('^(current_(week|month)_)plays') > 0, 1, 0))::BIGINT AS '\1users',
           sum(if(COLUMNS('^(current_(week|month)_(skip|like|dislike|share))s') > 0, 1, 0))::BIGINT AS '\1users'
    FROM station_track_user_rolling GROUP BY ALL
), refreshed AS (
    SELECT *
    FROM (
        SELECT COLUMNS('_id$|^total_|^wilson_'), DATE '2024-03-05' AS stamp_date,
               0 * coalesce(COLUMNS('^(current_day_.*)'), 0) AS '\1'
        FROM station_track_rolling WHERE stamp_date <> DATE '2024-03-05'
    ) NATURAL JOIN sums
)
SELECT * FROM station_track_rolling ANTI JOIN refreshed USING (group_id, station_id, track_id)
UNION ALL BY NAME
SELECT * FROM refreshed
