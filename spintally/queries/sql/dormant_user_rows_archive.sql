-- uses: lookback_counts
SELECT * FROM station_track_user_rolling ANTI JOIN lookback_counts USING (group_id, station_id, track_id, user_id)
WHERE (stamp_date IS NULL OR stamp_date < DATE '2024-03-05') AND total_likes = 0 AND total_dislikes = 0
