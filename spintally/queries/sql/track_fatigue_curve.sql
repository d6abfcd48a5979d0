-- uses: activity_rows
WITH days AS (
    SELECT group_id, user_id, track_id, startdate, sum(plays) AS plays, sum(skips) AS skips
    FROM activity_rows GROUP BY ALL
), remembered AS (
    SELECT group_id, user_id, track_id, a.startdate, a.plays, a.skips,
           least(sum(if(a.startdate - b.startdate BETWEEN 1 AND 30, b.plays, 0)), 20)::INT AS earlier_plays
    FROM days a JOIN days b USING (group_id, user_id, track_id) WHERE a.plays > 0 GROUP BY ALL
)
SELECT group_id, earlier_plays, count(*) AS listening_days, sum(plays)::BIGINT AS plays,
       sum(skips)::BIGINT AS skips, sum(skips) / sum(plays) AS skip_rate
FROM remembered GROUP BY ALL
