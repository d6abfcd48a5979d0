-- uses: judged_lines
SELECT line_id, file_name, verdict AS reason, line_text FROM judged_lines WHERE verdict NOT IN ('skipped', 'loaded')
