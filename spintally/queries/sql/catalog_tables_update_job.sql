-- uses: daily_rollover_users
SELECT * FROM daily_rollover_users
