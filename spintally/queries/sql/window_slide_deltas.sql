-- uses: trailing_track_counters
SELECT * FROM (
    SELECT COLUMNS('_id$'),
           sum(if(as_of = '2024-03-04', 1, -1) * COLUMNS('^(.*_(plays|users))$'))::BIGINT AS '\1_delta'
    FROM trailing_track_counters WHERE as_of IN ('2024-03-03', '2024-03-04') GROUP BY ALL
)
WHERE [week_plays_delta, month_plays_delta, week_users_delta, month_users_delta] <> [0, 0, 0, 0]
