-- The rolling counters of each station track on every date whose month holds one of its rows.
-- uses: activity_rows
SELECT startdate + later::INT AS as_of, group_id, station_id, track_id,
       sum(if(later < 7, plays, 0))::BIGINT AS week_plays, sum(plays)::BIGINT AS month_plays,
       sum(if(later < 7, skips, 0))::BIGINT AS week_skips, sum(skips)::BIGINT AS month_skips,
       count(DISTINCT user_id) FILTER (plays > 0 AND later < 7) AS week_users,
       count(DISTINCT user_id) FILTER (plays > 0) AS month_users,
       min(later) < 7 AS has_week
FROM (SELECT *, unnest(range(30)) AS later FROM activity_rows) GROUP BY ALL
