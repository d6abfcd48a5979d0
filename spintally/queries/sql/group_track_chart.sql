-- uses: activity_rows
WITH weeks AS (
    SELECT group_id, track_id, age <= 7 AS is_recent, count(DISTINCT user_id) AS listeners, sum(plays)::BIGINT AS plays
    FROM activity_rows WHERE age BETWEEN 1 AND 14 AND plays > 0 GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, is_recent ORDER BY listeners DESC, plays DESC, track_id) AS place
    FROM weeks
)
SELECT group_id, a.place::INT AS chart_rank, track_id, a.listeners, a.plays, b.place AS previous_rank
FROM (FROM placed WHERE is_recent AND place <= 100) a
LEFT JOIN (FROM placed WHERE NOT is_recent) b USING (group_id, track_id)
