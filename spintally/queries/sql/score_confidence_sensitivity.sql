-- uses: rolled_weighted_tracks
WITH levels AS (
    SELECT *, unnest([90, 95, 99]) AS confidence_pct, unnest([1.645, 1.96, 2.576])::DOUBLE AS z
    FROM rolled_weighted_tracks WHERE p >= 0 AND q >= 0
), placed AS (
    SELECT COLUMNS('_id$'), confidence_pct,
           (p + z * z / 2 - z * sqrt(p * q / (p + q) + z * z / 4)) / (p + q + z * z) AS score,
           row_number() OVER (
               PARTITION BY group_id, station_id, confidence_pct ORDER BY round(score, 9) DESC, track_id) AS place
    FROM levels
)
SELECT group_id, station_id, a.confidence_pct, count(*) AS scored_tracks, avg(a.score) AS mean_score,
       (count(*) FILTER (a.place <= 10 AND b.place <= 10))::INT AS top_ten_shared
FROM placed a JOIN (FROM placed WHERE confidence_pct = 95) b USING (group_id, station_id, track_id)
GROUP BY ALL
