-- uses: lookback_counts
WITH sides AS (
    SELECT 'counts_to_users' AS link, group_id, known FROM lookback_counts
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM station_track_user_rolling)
    UNION ALL
    SELECT 'users_to_counts', group_id, known FROM station_track_user_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM lookback_counts)
    UNION ALL
    SELECT 'users_to_tracks', group_id, known FROM station_track_user_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM station_track_rolling)
    UNION ALL
    SELECT 'tracks_to_users', group_id, known FROM station_track_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT group_id, station_id, track_id, true AS known FROM station_track_user_rolling)
    UNION ALL
    SELECT 'tracks_to_track_rolling', group_id, known FROM station_track_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM track_rolling)
    UNION ALL
    SELECT 'users_to_track_user_rolling', group_id, known FROM station_track_user_rolling
    NATURAL LEFT JOIN (SELECT DISTINCT COLUMNS('_id$'), true AS known FROM track_user_rolling)
)
SELECT link, group_id, count(*) AS left_rows, count(*) - count(known) AS unmatched_rows FROM sides GROUP BY ALL
