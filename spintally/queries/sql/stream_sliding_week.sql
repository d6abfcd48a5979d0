-- uses: trailing_track_counters
SELECT COLUMNS('_id$'), as_of AS week_end, COLUMNS('^week_') FROM trailing_track_counters WHERE has_week
