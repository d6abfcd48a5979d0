-- uses: month_user_totals
WITH fresh AS (
    SELECT group_id, track_id, count(*) FILTER (plays > 0) AS heard, count(*) FILTER (skips > 0) AS skipped
    FROM month_user_totals GROUP BY ALL
)
SELECT group_id, track_id, coalesce(heard, 0) AS current_month_users,
       coalesce(skipped, 0) AS current_month_skipusers,
       CASE WHEN t.group_id IS NULL THEN 'inserted'
            WHEN t.current_month_users = coalesce(heard, 0) AND t.current_month_skipusers = coalesce(skipped, 0)
            THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM track_rolling) t FULL JOIN fresh USING (group_id, track_id)
