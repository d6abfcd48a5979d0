-- uses: daily_rollover_tracks as station_track_rolling, station_ranks
SELECT group_id, station_id, place::INT AS track_rank, track_id, wilson_score, current_week_plays, current_month_users
FROM station_ranks WHERE place <= 20
