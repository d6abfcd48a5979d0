-- uses: user_window_sums as uncorrected
-- uses: count_changes_merge as station_track_user_counts, user_window_sums as corrected
SELECT COLUMNS('_id$'), coalesce(COLUMNS('^(current_.*)'), 0) AS '\1',
       coalesce(current_month_plays, 0) - coalesce(plays_before, 0) AS month_plays_delta
FROM (
    SELECT COLUMNS('_id$') FROM station_track_user_rolling
    INTERSECT
    SELECT group_id, station_id, track_id, user_id FROM count_changes
    WHERE change_type IN ('upsert', 'delete') AND date_type = 'D' AND DATE '2024-03-05' - startdate < 30
)
NATURAL LEFT JOIN corrected
NATURAL LEFT JOIN (SELECT COLUMNS('_id$'), current_month_plays AS plays_before FROM uncorrected)
