-- uses: judged_lines
SELECT file_name, count(*) AS line_count, count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict = 'loaded') AS loaded_lines,
       line_count - skipped_lines - loaded_lines AS rejected_lines,
       (min(f[6]) FILTER (verdict = 'loaded'))::DATE AS first_date,
       (max(f[6]) FILTER (verdict = 'loaded'))::DATE AS last_date
FROM judged_lines GROUP BY file_name
