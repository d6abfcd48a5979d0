WITH listed AS (
    SELECT 'station_track_user_rolling' AS table_name, concat_ws('|', *COLUMNS('_id$')) AS key_text, wilson_score,
           [*COLUMNS('^(current|total)_')] AS numbers, [*COLUMNS('_week_')] AS weeks, [*COLUMNS('_month_')] AS months
    FROM station_track_user_rolling
    UNION ALL
    SELECT 'station_track_rolling', concat_ws('|', *COLUMNS('_id$')), wilson_score,
           [*COLUMNS('^(current|total)_')], [*COLUMNS('_week_')], [*COLUMNS('_month_')]
    FROM station_track_rolling
), hits AS (
    SELECT table_name, key_text,
           len([n FOR n IN numbers IF n IS NULL]) AS null_counter,
           len([n FOR n IN numbers IF n < 0]) AS negative_counter,
           len([pair FOR pair IN list_zip(weeks, months) IF pair[1] > pair[2]]) AS week_over_month,
           if(wilson_score NOT BETWEEN 0 AND 1, 1, 0) AS score_out_of_range
    FROM listed
)
SELECT table_name, key_text, rule, hit::INT AS columns_hit
FROM (UNPIVOT hits ON COLUMNS(* EXCLUDE (table_name, key_text)) INTO NAME rule VALUE hit) WHERE hit > 0
