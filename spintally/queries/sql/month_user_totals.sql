-- Each listener's plays and skips of each track in the month, over all stations.
-- uses: daily_rows
SELECT group_id, track_id, user_id, sum(plays)::BIGINT AS plays, sum(skips)::BIGINT AS skips
FROM daily_rows WHERE age < 30 GROUP BY ALL
