-- uses: winning_changes
SELECT group_id, station_id, track_id, user_id, date_type, startdate,
       if(change_type = 'upsert', COLUMNS('^(.*_count)$'), NULL) AS '\1',
       change_id, change_type = 'delete' AS deleted
FROM winning_changes
