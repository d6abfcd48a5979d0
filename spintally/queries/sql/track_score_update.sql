-- uses: weighted_tracks
SELECT COLUMNS('_id$'), matched, p AS positive_weight, q AS negative_weight, wilson_score FROM weighted_tracks
