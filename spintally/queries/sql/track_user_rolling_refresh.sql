-- uses: month_user_totals
SELECT group_id, track_id, user_id, coalesce(plays, 0) AS current_month_plays,
       coalesce(skips, 0) AS current_month_skips,
       CASE WHEN t.group_id IS NULL THEN 'inserted'
            WHEN t.current_month_plays = coalesce(plays, 0) AND t.current_month_skips = coalesce(skips, 0)
            THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM track_user_rolling) t FULL JOIN month_user_totals USING (group_id, track_id, user_id)
