-- uses: zero_filled_tracks as station_track_rolling, weighted_tracks
SELECT * EXCLUDE (matched, p, q) REPLACE (coalesce(wilson_score, 0) AS wilson_score) FROM weighted_tracks
