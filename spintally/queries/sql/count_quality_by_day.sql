SELECT startdate, count(*) AS row_count, count(*) FILTER (date_type = 'D') AS daily_rows,
       count(*) - count(*) FILTER (date_type IN ('D', 'W', 'M')) AS unknown_type_rows,
       count(*) FILTER (list_count(ids) < 4) AS null_id_rows,
       count(*) FILTER (list_count(counts) < 5) AS null_count_rows,
       count(*) FILTER (list_min(counts) < 0) AS negative_rows,
       count(*) FILTER (skips_count > streams_count) AS skips_over_plays_rows,
       count(*) - count(DISTINCT (ids, date_type, counts)) AS repeated_rows
FROM (SELECT *, [*COLUMNS('_id$')] AS ids, [*COLUMNS('_count$')] AS counts FROM station_track_user_counts)
GROUP BY startdate
