-- uses: activity_rows
SELECT group_id, track_id, sum(plays)::BIGINT AS estimated_plays,
       (sum(sum(plays)) OVER (PARTITION BY group_id))::BIGINT AS group_plays
FROM activity_rows WHERE age < 30 GROUP BY group_id, track_id
QUALIFY group_plays > 0 AND estimated_plays >= 0.005 * group_plays
