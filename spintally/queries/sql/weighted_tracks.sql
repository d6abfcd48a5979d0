-- Every track row with the weights p and q, and rescored if it has a totals row.
WITH weighted AS (
    SELECT r.*, t.group_id IS NOT NULL AS matched,
           (0.001 + r.total_likes + r.current_week_likeusers + 0.8 * r.current_day_users
                  + 0.5 * r.current_month_users + 0.1 * t.current_month_users)::DOUBLE AS p,
           (0.001 + r.total_dislikes + r.current_week_dislikeusers + r.current_day_skipusers
                  + r.current_month_skipusers + 0.2 * t.current_month_skipusers)::DOUBLE AS q,
           1.96::DOUBLE AS z
    FROM station_track_rolling r LEFT JOIN (SELECT DISTINCT * FROM track_rolling) t USING (group_id, track_id)
)
SELECT * EXCLUDE (z) REPLACE (
    CASE WHEN NOT matched THEN wilson_score
         WHEN p >= 0 AND q >= 0 THEN (p + z * z / 2 - z * sqrt(p * q / (p + q) + z * z / 4)) / (p + q + z * z)
    END AS wilson_score)
FROM weighted
