-- uses: daily_rollover_tracks, usable_events
SELECT *, skips / nullif(plays, 0) AS skip_rate, likes / nullif(plays, 0) AS like_rate
FROM (
    SELECT group_id, least(round(wilson_score * 1e9)::BIGINT // 100000000, 9)::INT AS score_band,
           count(DISTINCT (station_id, track_id)) AS tracks, count(*) FILTER (event_type = 'play') AS plays,
           count(*) FILTER (event_type = 'skip') AS skips, count(*) FILTER (event_type = 'like') AS likes
    FROM daily_rollover_tracks
    NATURAL LEFT JOIN (FROM usable_events WHERE startdate BETWEEN '2024-03-06' AND '2024-03-12')
    WHERE wilson_score BETWEEN 0 AND 1 GROUP BY ALL
)
