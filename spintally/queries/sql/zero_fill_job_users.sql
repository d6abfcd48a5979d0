-- uses: zero_filled_users as station_track_user_rolling, weighted_users
SELECT * EXCLUDE (matched, p, q) REPLACE (coalesce(wilson_score, 0) AS wilson_score) FROM weighted_users
