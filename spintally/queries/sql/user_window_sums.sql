-- uses: lookback_counts
SELECT COLUMNS('_id$'),
       sum(if(age < 7, COLUMNS('^(.*)_count$'), 0))::BIGINT AS 'current_week_\1',
       sum(if(age < 30, COLUMNS('^(.*)_count$'), 0))::BIGINT AS 'current_month_\1',
       count(*) AS count_rows, max(startdate) AS last_date
FROM (SELECT * RENAME (streams_count AS plays_count), DATE '2024-03-05' - startdate AS age FROM lookback_counts)
WHERE COLUMNS('_id$') IS NOT NULL
GROUP BY ALL
