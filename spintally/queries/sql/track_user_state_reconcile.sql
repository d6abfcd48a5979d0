WITH summed AS (
    SELECT group_id, station_id, track_id, sum(coalesce(current_month_plays, 0))::BIGINT AS summed_plays,
           count(*) FILTER (current_month_plays > 0) AS summed_users
    FROM station_track_user_rolling GROUP BY ALL
)
SELECT group_id, station_id, track_id,
       CASE WHEN t.group_id IS NULL THEN 'no_track_row' WHEN summed.group_id IS NULL THEN 'no_user_rows'
            ELSE 'differs' END AS finding,
       current_month_plays AS track_plays, summed_plays, current_month_users AS track_users, summed_users
FROM station_track_rolling t FULL JOIN summed USING (group_id, station_id, track_id)
WHERE (current_month_plays = summed_plays AND current_month_users = summed_users) IS NOT TRUE
