-- uses: activity_rows
WITH RECURSIVE heard AS (
    SELECT *, count(*) OVER (PARTITION BY group_id, station_id) AS listeners
    FROM (SELECT DISTINCT group_id, station_id, user_id FROM activity_rows WHERE plays > 0 AND age < 30)
), links AS (
    SELECT group_id, a.station_id AS reached, b.station_id AS onward
    FROM heard a JOIN heard b USING (group_id, user_id)
    GROUP BY ALL HAVING count(*) >= 2 AND 10 * count(*) >= max(a.listeners) + max(b.listeners) - count(*)
), chains AS (
    SELECT DISTINCT group_id, station_id, listeners, station_id AS reached FROM heard
    UNION
    SELECT group_id, station_id, listeners, onward FROM chains JOIN links USING (group_id, reached)
)
SELECT group_id, station_id, listeners, min(reached) AS cluster_id, count(*) AS cluster_size FROM chains GROUP BY ALL
