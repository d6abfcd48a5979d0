-- Every track row with a valid score, and its place on its station.
SELECT *, row_number() OVER (PARTITION BY group_id, station_id ORDER BY round(wilson_score, 9) DESC, track_id) AS place
FROM station_track_rolling WHERE wilson_score BETWEEN 0 AND 1
