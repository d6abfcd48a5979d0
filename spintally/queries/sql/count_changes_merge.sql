-- uses: winning_changes
SELECT * FROM station_track_user_counts
ANTI JOIN winning_changes USING (group_id, station_id, track_id, user_id, date_type, startdate)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winning_changes WHERE change_type = 'upsert'
