-- uses: daily_rollover_tracks
SELECT COLUMNS('_id$'), current_week_plays, current_month_plays, current_week_users,
       (current_week_plays / 7) / ((current_month_plays - current_week_plays + 1) / 23) AS lift
FROM daily_rollover_tracks
WHERE stamp_date = DATE '2024-03-05' AND current_week_users >= 3 AND current_month_plays >= current_week_plays
  AND 23 * current_week_plays >= 14 * (current_month_plays - current_week_plays + 1)
