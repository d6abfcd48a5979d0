-- The count rows that the daily job reads on 2024-03-05.
SELECT * FROM station_track_user_counts WHERE date_type = 'D' AND DATE '2024-03-05' - startdate < 40
