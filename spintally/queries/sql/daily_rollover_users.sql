-- uses: user_counter_rollover as station_track_user_rolling, weighted_users
SELECT * EXCLUDE (matched, p, q) FROM weighted_users
