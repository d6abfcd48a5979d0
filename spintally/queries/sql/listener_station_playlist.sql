-- uses: daily_rollover_users, daily_rollover_tracks
WITH candidates AS (
    SELECT group_id, station_id, user_id, track_id,
           t.wilson_score + if(u.wilson_score BETWEEN 0 AND 1, u.wilson_score, 0) AS blended_score
    FROM (SELECT DISTINCT group_id, station_id, user_id FROM daily_rollover_users)
    JOIN daily_rollover_tracks t USING (group_id, station_id)
    LEFT JOIN daily_rollover_users u USING (group_id, station_id, track_id, user_id)
    WHERE t.wilson_score BETWEEN 0 AND 1 AND (u.total_dislikes > 0) IS NOT TRUE
)
SELECT group_id, station_id, user_id,
       row_number() OVER (
           PARTITION BY group_id, station_id, user_id ORDER BY round(blended_score, 9) DESC, track_id
       )::INT AS track_rank,
       track_id, blended_score
FROM candidates QUALIFY track_rank <= 10
