-- uses: daily_rows
WITH weeks AS (
    SELECT COLUMNS('_id$'), startdate AS first_day, coalesce(sum(streams_count), 0)::BIGINT AS weekly_plays,
           coalesce(sum(skips_count), 0)::BIGINT AS weekly_skips
    FROM station_track_user_counts WHERE date_type = 'W' AND COLUMNS('_id$|^startdate$') IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT COLUMNS('_id$'), first_day AS startdate,
           weekly_plays, sum(if(d.startdate - first_day BETWEEN 0 AND 6, plays, 0))::BIGINT AS daily_plays,
           weekly_skips, sum(if(d.startdate - first_day BETWEEN 0 AND 6, skips, 0))::BIGINT AS daily_skips
    FROM weeks NATURAL LEFT JOIN daily_rows d GROUP BY ALL
)
WHERE weekly_plays <> daily_plays OR weekly_skips <> daily_skips
