SELECT table_name, group_id,
       CASE WHEN age IS NULL THEN 'missing' WHEN age < 0 THEN 'future' WHEN age = 0 THEN 'today'
            WHEN age = 1 THEN 'yesterday' ELSE 'older' END AS freshness,
       coalesce(age <> 0, false) AS due, count(*) AS row_count,
       count(*) FILTER (current_day_plays > 0) AS rows_with_day_plays, min(stamp_date) AS oldest_stamp
FROM (
    SELECT 'station_track_user_rolling' AS table_name, DATE '2024-03-05' - stamp_date AS age, *
    FROM station_track_user_rolling
    UNION ALL BY NAME
    SELECT 'station_track_rolling' AS table_name, DATE '2024-03-05' - stamp_date AS age, *
    FROM station_track_rolling
)
GROUP BY ALL
