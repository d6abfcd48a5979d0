-- The deciding change of each count key.
SELECT * FROM count_changes
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY group_id, station_id, track_id, user_id, date_type, startdate
    ORDER BY changed_at DESC, change_id DESC) = 1
