-- uses: usable_events
SELECT group_id, station_id, track_id, user_id, startdate, sum(COLUMNS('^(.*_count)$'))::BIGINT AS '\1',
       count(event_id) = count(*) AS inserted
FROM (SELECT * FROM usable_events UNION ALL BY NAME SELECT * FROM station_track_user_counts WHERE date_type = 'D')
GROUP BY ALL HAVING count(event_id) > 0
