-- A track row for each date with a play or a skip, holding that date's listeners and skippers.
-- uses: usable_events
SELECT *
FROM (
    SELECT startdate AS event_date, group_id, station_id, track_id,
           count(DISTINCT user_id) FILTER (event_type = 'play') AS current_day_users,
           count(DISTINCT user_id) FILTER (event_type = 'skip') AS current_day_skipusers
    FROM usable_events WHERE event_type IN ('play', 'skip') GROUP BY ALL
)
NATURAL LEFT JOIN (SELECT * EXCLUDE (current_day_users, current_day_skipusers) FROM station_track_rolling)
