-- uses: live_track_rows as station_track_rolling, weighted_tracks
SELECT event_date, COLUMNS('_id$'), current_day_users, current_day_skipusers,
       if(matched, wilson_score, NULL) AS live_score
FROM weighted_tracks
