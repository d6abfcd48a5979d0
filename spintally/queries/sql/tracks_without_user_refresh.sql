-- The track rows as the daily job leaves them when its first step has failed.
-- uses: track_counter_rollover as station_track_rolling, weighted_tracks
SELECT * EXCLUDE (matched, p, q) FROM weighted_tracks
