-- uses: user_counter_rollover
SELECT * FROM user_counter_rollover
