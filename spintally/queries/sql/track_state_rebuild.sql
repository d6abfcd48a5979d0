-- uses: user_window_sums
SELECT group_id, station_id, track_id, DATE '2024-03-05' AS stamp_date,
       sum(coalesce(COLUMNS('^(current_week_.*)'), 0))::BIGINT AS '\1',
       count(*) FILTER (current_week_plays > 0) AS current_week_users,
       sum(if(COLUMNS('^(current_week_(skip|like|dislike|share))s') > 0, 1, 0))::BIGINT AS '\1users',
       sum(coalesce(COLUMNS('^(current_month_.*)'), 0))::BIGINT AS '\1',
       count(*) FILTER (current_month_plays > 0) AS current_month_users,
       sum(if(COLUMNS('^(current_month_(skip|like|dislike|share))s') > 0, 1, 0))::BIGINT AS '\1users'
FROM user_window_sums GROUP BY ALL
