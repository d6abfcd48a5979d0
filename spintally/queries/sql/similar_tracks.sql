WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY group_id, track_id) AS audience
    FROM (SELECT DISTINCT COLUMNS('_id$') FROM track_user_rolling WHERE current_month_plays > 0)
), alike AS (
    SELECT group_id, a.track_id, b.track_id AS similar_track_id, count(*) AS shared_listeners,
           count(*) / sqrt(max(a.audience) * max(b.audience)) AS similarity
    FROM heard a JOIN heard b USING (group_id, user_id) WHERE a.track_id <> b.track_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT group_id, track_id,
       row_number() OVER (
           PARTITION BY group_id, track_id ORDER BY round(similarity, 9) DESC, similar_track_id)::INT AS similar_rank,
       similar_track_id, shared_listeners, similarity
FROM alike QUALIFY similar_rank <= 10
