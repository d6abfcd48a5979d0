SELECT DISTINCT event_id,
       CASE WHEN list_count([group_id, station_id, track_id, user_id]) < 4 OR event_time IS NULL THEN 'missing_field'
            WHEN (event_type IN ('play', 'skip', 'like', 'dislike', 'share')) IS NOT TRUE THEN 'other_type'
            WHEN event_time > received_at + INTERVAL 5 MINUTES THEN 'clock_ahead'
            WHEN event_time < received_at - INTERVAL 48 HOURS THEN 'late'
       END AS reason,
       make_timestamp(epoch_us(event_time))::DATE AS event_date, client_info
FROM listen_events WHERE reason IS NOT NULL
