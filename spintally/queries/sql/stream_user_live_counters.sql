-- uses: usable_events
SELECT COLUMNS('_id$'), sum(COLUMNS('^(current_day_.*|total_.*)'))::BIGINT AS '\1', bool_and(is_event) AS inserted
FROM (
    SELECT COLUMNS('_id$'), if(stamp_date = DATE '2024-03-05', COLUMNS('^(current_day_.*)'), 0) AS '\1',
           total_likes, total_dislikes, false AS is_event
    FROM station_track_user_rolling
    UNION ALL
    SELECT group_id, station_id, track_id, user_id, COLUMNS('_count$'), likes_count, dislikes_count, true
    FROM usable_events WHERE startdate = DATE '2024-03-05'
)
GROUP BY ALL HAVING bool_or(is_event)
