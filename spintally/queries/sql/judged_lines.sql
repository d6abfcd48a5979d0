-- Every delivered line with its trimmed fields f and its verdict.
SELECT *,
       CASE WHEN line_text IS NULL OR f = [''] OR f[1] = 'group_id' THEN 'skipped'
            WHEN len(f) <> 11 THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(x, '[0-9]{1,18}') FOR x IN f[1:4]]) THEN 'bad_id'
            WHEN f[5] NOT IN ('D', 'W', 'M') THEN 'bad_date_type'
            WHEN NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[6] LIKE '0000%'
                 OR try_cast(f[6] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT list_bool_and([x = '' OR regexp_full_match(x, '-?[0-9]{1,18}') FOR x IN f[7:11]])
                 THEN 'bad_count'
            ELSE 'loaded'
       END AS verdict
FROM (SELECT *, [trim(x, ' ' || chr(13)) FOR x IN string_split(line_text, ',')] AS f FROM count_export_lines)
