-- Counters and totals summed from the user rows that have no track row, stamped the day before.
WITH orphans AS (
    SELECT * FROM station_track_user_rolling ANTI JOIN station_track_rolling USING (group_id, station_id, track_id)
)
SELECT * FROM station_track_rolling WHERE false
UNION ALL BY NAME
SELECT group_id, station_id, track_id, DATE '2024-03-04' AS stamp_date,
       0 * count(COLUMNS('^(current_day_.*)')) AS '\1',
       0 AS current_day_users,
       0 * count(COLUMNS('^(current_day_(skip|like|dislike|share))s')) AS '\1users',
       sum(coalesce(COLUMNS('^(current_(week|month)_.*|total_.*)'), 0))::BIGINT AS '\1',
       sum(if(COLUMNS('^(current_(week|month)_)plays') > 0, 1, 0))::BIGINT AS '\1users',
       sum(if(COLUMNS('^(current_(week|month)_(skip|like|dislike|share))s') > 0, 1, 0))::BIGINT AS '\1users'
FROM orphans GROUP BY group_id, station_id, track_id
