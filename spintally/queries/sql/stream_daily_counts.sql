-- uses: usable_events
SELECT group_id, station_id, track_id, user_id, date_type, startdate, sum(COLUMNS('^(.*_count)$'))::BIGINT AS '\1'
FROM usable_events
WHERE event_time BETWEEN received_at - INTERVAL 48 HOURS AND received_at + INTERVAL 5 MINUTES
GROUP BY ALL
