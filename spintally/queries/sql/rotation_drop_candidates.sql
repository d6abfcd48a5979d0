-- uses: rolled_weighted_tracks
SELECT COLUMNS('_id$'), p AS positive_weight, q AS negative_weight, wilson_score,
       CASE WHEN p >= 0 AND q >= 0
            THEN (p + z * z / 2 + z * sqrt(p * q / (p + q) + z * z / 4)) / (p + q + z * z) END AS upper_bound
FROM (SELECT *, 1.96::DOUBLE AS z FROM rolled_weighted_tracks) WHERE upper_bound < 0.5
