-- uses: trailing_track_counters
SELECT * EXCLUDE (has_week) FROM trailing_track_counters WHERE as_of BETWEEN '2024-02-05' AND '2024-03-05'
