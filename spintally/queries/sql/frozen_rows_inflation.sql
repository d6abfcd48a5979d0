-- uses: user_counter_rollover
SELECT group_id, station_id, track_id, count(*) FILTER (frozen) AS frozen_users,
       (sum(current_month_plays) FILTER (frozen))::BIGINT AS frozen_plays, count(*) AS month_users,
       sum(current_month_plays)::BIGINT AS month_plays, frozen_plays / month_plays AS frozen_share
FROM (SELECT *, stamp_date IS DISTINCT FROM DATE '2024-03-05' AS frozen FROM user_counter_rollover)
WHERE current_month_plays > 0
GROUP BY group_id, station_id, track_id HAVING bool_or(frozen)
