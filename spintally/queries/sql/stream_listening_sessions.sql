-- uses: usable_events
WITH moments AS (
    SELECT group_id, station_id, user_id, make_timestamp(epoch_us(event_time)) AS moment,
           sum(streams_count) AS plays, sum(skips_count) AS skips
    FROM usable_events GROUP BY ALL
), starts AS (
    SELECT *, if(moment < lag(moment) OVER listening + INTERVAL 30 MINUTES, NULL, moment) AS opening
    FROM moments WINDOW listening AS (PARTITION BY group_id, station_id, user_id ORDER BY moment)
)
SELECT COLUMNS('_id$'), session_start, max(moment) AS session_end, sum(plays)::BIGINT AS plays,
       sum(skips)::BIGINT AS skips, arg_max(skips > 0, moment) AS ended_on_skip
FROM (
    SELECT *, max(opening) OVER (PARTITION BY group_id, station_id, user_id ORDER BY moment) AS session_start
    FROM starts
)
GROUP BY ALL
