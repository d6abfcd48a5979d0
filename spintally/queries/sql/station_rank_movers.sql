-- uses: station_ranks as earlier
-- uses: daily_rollover_tracks as station_track_rolling, station_ranks as later
SELECT group_id, station_id, track_id, if(later.place <= 10, 'entered', 'left') AS movement,
       earlier.place AS old_rank, later.place AS new_rank
FROM earlier FULL JOIN later USING (group_id, station_id, track_id)
WHERE ((earlier.place <= 10) IS TRUE) <> ((later.place <= 10) IS TRUE)
