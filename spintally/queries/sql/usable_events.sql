-- Each complete event of a counted type once, also in the form of a daily count row.
SELECT DISTINCT *, 'D' AS date_type, make_timestamp(epoch_us(event_time))::DATE AS startdate,
       (event_type = 'play')::BIGINT AS streams_count, (event_type = 'skip')::BIGINT AS skips_count,
       (event_type = 'like')::BIGINT AS likes_count, (event_type = 'dislike')::BIGINT AS dislikes_count,
       (event_type = 'share')::BIGINT AS shares_count
FROM listen_events
WHERE COLUMNS('_id$|^event_time$') IS NOT NULL AND event_type IN ('play', 'skip', 'like', 'dislike', 'share')
