-- Complete daily rows with null counts as 0, and their age in days on 2024-03-05.
SELECT group_id, station_id, track_id, user_id, startdate, DATE '2024-03-05' - startdate AS age,
       coalesce(streams_count, 0) AS plays, coalesce(skips_count, 0) AS skips,
       coalesce(likes_count, 0) AS likes, coalesce(dislikes_count, 0) AS dislikes,
       coalesce(shares_count, 0) AS shares
FROM station_track_user_counts
WHERE date_type = 'D' AND COLUMNS('_id$|^startdate$') IS NOT NULL
