-- uses: daily_rows
SELECT COLUMNS('_id$'), DATE '2024-03-05' AS stamp_date,
       0 * max(COLUMNS('^(.*s)$')) AS 'current_day_\1',
       sum(if(age < 7, COLUMNS('^(.*s)$'), 0))::BIGINT AS 'current_week_\1',
       sum(if(age < 30, COLUMNS('^(.*s)$'), 0))::BIGINT AS 'current_month_\1',
       sum(COLUMNS('^(.*likes)$'))::BIGINT AS 'total_\1', NULL::DOUBLE AS wilson_score
FROM (SELECT * FROM daily_rows ANTI JOIN station_track_user_rolling USING (group_id, station_id, track_id, user_id))
GROUP BY ALL HAVING min(age) < 40
