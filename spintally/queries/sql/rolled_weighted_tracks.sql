-- The track rows as the daily job leaves them, with the weights of their scores.
-- uses: user_counter_rollover as station_track_user_rolling
-- uses: track_counter_rollover as station_track_rolling, weighted_tracks
SELECT * FROM weighted_tracks
