-- uses: activity_rows
SELECT CASE WHEN group_id IS NULL THEN 'all' WHEN station_id IS NULL THEN 'group' ELSE 'station' END AS level,
       *, skips / nullif(plays, 0) AS skip_rate
FROM (
    SELECT group_id, station_id, sum(COLUMNS('^(.*s)$'))::BIGINT AS '\1',
           count(DISTINCT user_id) FILTER (plays > 0) AS listeners,
           count(DISTINCT track_id) FILTER (plays > 0) AS tracks
    FROM activity_rows WHERE age < 30 GROUP BY ROLLUP (group_id, station_id) HAVING count(*) > 0
)
