-- uses: judged_lines
SELECT line_id, f[1]::BIGINT AS group_id, f[2]::BIGINT AS station_id, f[3]::BIGINT AS track_id,
       f[4]::BIGINT AS user_id, f[5] AS date_type, f[6]::DATE AS startdate,
       nullif(f[7], '')::BIGINT AS streams_count, nullif(f[8], '')::BIGINT AS skips_count,
       nullif(f[9], '')::BIGINT AS likes_count, nullif(f[10], '')::BIGINT AS dislikes_count,
       nullif(f[11], '')::BIGINT AS shares_count
FROM judged_lines WHERE verdict = 'loaded'
