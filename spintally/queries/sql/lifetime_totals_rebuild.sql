SELECT group_id, station_id, track_id,
       coalesce(sum(likes_count), 0)::BIGINT AS total_likes,
       coalesce(sum(dislikes_count), 0)::BIGINT AS total_dislikes,
       coalesce(sum(likes_count), 0)::BIGINT - max(r.total_likes) AS likes_correction,
       coalesce(sum(dislikes_count), 0)::BIGINT - max(r.total_dislikes) AS dislikes_correction
FROM station_track_rolling r
NATURAL LEFT JOIN (SELECT * FROM station_track_user_counts WHERE date_type IN ('D', 'M'))
GROUP BY ALL
