-- Every user row with the weights p and q, and rescored if it has a totals row.
WITH weighted AS (
    SELECT r.*, t.group_id IS NOT NULL AS matched,
           (0.001 + r.total_likes + r.current_week_likes + 0.8 * r.current_day_plays
                  + 0.5 * r.current_month_plays + 0.1 * t.current_month_plays)::DOUBLE AS p,
           (0.001 + r.total_dislikes + r.current_week_dislikes + r.current_day_skips
                  + r.current_month_skips + 0.2 * t.current_month_skips)::DOUBLE AS q,
           1.96::DOUBLE AS z
    FROM station_track_user_rolling r
    LEFT JOIN (SELECT DISTINCT * FROM track_user_rolling) t USING (group_id, track_id, user_id)
)
SELECT * EXCLUDE (z) REPLACE (
    CASE WHEN NOT matched THEN wilson_score
         WHEN p >= 0 AND q >= 0 THEN (p + z * z / 2 - z * sqrt(p * q / (p + q) + z * z / 4)) / (p + q + z * z)
    END AS wilson_score)
FROM weighted
