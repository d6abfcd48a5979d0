-- uses: rolled_weighted_tracks
SELECT * EXCLUDE (matched, p, q) FROM rolled_weighted_tracks
