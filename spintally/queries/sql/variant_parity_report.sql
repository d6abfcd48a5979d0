-- uses: daily_rollover_users, daily_rollover_tracks, zero_fill_job_users, zero_fill_job_tracks
WITH forms AS (
    SELECT grain, fills, group_id, concat_ws('|', *COLUMNS('_id$')) AS ids, [*COLUMNS('^current_')]::VARCHAR AS counters,
           stamp_date, wilson_score, current_month_plays
    FROM (
        SELECT 'user' AS grain, false AS fills, * FROM daily_rollover_users UNION ALL BY NAME
        SELECT 'user' AS grain, true AS fills, * FROM zero_fill_job_users UNION ALL BY NAME
        SELECT 'track' AS grain, false AS fills, * FROM daily_rollover_tracks UNION ALL BY NAME
        SELECT 'track' AS grain, true AS fills, * FROM zero_fill_job_tracks
    )
)
SELECT grain, a.group_id,
       CASE WHEN b.fills IS NULL THEN 'dropped'
            WHEN a.counters <> b.counters THEN 'counters_differ'
            WHEN (a.wilson_score IS NULL) <> (b.wilson_score IS NULL)
                 OR abs(a.wilson_score - b.wilson_score) > 1e-9 THEN 'score_differs'
            WHEN a.stamp_date IS DISTINCT FROM b.stamp_date THEN 'stamp_differs' ELSE 'same' END AS outcome,
       count(*) AS row_count,
       sum(coalesce(b.current_month_plays, 0) - coalesce(a.current_month_plays, 0))::BIGINT AS month_plays_gap
FROM (FROM forms WHERE NOT fills) a LEFT JOIN (FROM forms WHERE fills) b USING (grain, ids)
GROUP BY ALL
