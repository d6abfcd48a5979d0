WITH active AS (
    SELECT user_id FROM listen_events
    UNION SELECT user_id FROM station_track_user_counts WHERE startdate > DATE '2024-03-05' - 60
), marked AS (
    SELECT *, user_id IS NOT NULL AND NOT EXISTS (FROM active WHERE active.user_id = counts.user_id) AS erased
    FROM station_track_user_counts AS counts
)
SELECT * EXCLUDE (erased) FROM marked WHERE NOT erased
UNION ALL
SELECT group_id, station_id, track_id, NULL::BIGINT, date_type, startdate, sum(COLUMNS('_count$'))::BIGINT
FROM marked WHERE erased GROUP BY group_id, station_id, track_id, date_type, startdate
