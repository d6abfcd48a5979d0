-- uses: activity_rows
WITH calendar AS (
    SELECT group_id, unnest(generate_series(DATE '2024-01-01', DATE '2024-03-05', INTERVAL 1 DAY))::DATE AS as_of
    FROM (SELECT DISTINCT group_id FROM activity_rows)
), seen AS (
    SELECT group_id, as_of, user_id, min(as_of - startdate) AS nearest,
           min(as_of - startdate) FILTER (startdate < as_of) AS nearest_earlier
    FROM calendar NATURAL JOIN (SELECT DISTINCT group_id, user_id, startdate FROM activity_rows WHERE plays > 0)
    WHERE startdate <= as_of GROUP BY ALL
)
SELECT group_id, as_of, count(*) FILTER (nearest < 1) AS day_users, count(*) FILTER (nearest < 7) AS week_users,
       count(*) FILTER (nearest < 30) AS month_users,
       count(*) FILTER (nearest = 0 AND nearest_earlier IS NULL) AS new_users,
       count(*) FILTER (nearest = 0 AND nearest_earlier > 30) AS returning_users
FROM calendar NATURAL LEFT JOIN seen GROUP BY ALL
