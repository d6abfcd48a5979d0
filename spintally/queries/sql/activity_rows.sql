-- Daily rows with negative counts as 0.
-- uses: daily_rows
SELECT COLUMNS('_id$'), startdate, age, greatest(COLUMNS('^(plays|skips|likes|dislikes|shares)$'), 0) AS '\1'
FROM daily_rows
