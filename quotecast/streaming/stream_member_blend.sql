-- Every quote's bagged price once all predictions have arrived.
WITH stored AS (
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_boosted
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
    UNION ALL
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_forest
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
),
clamped AS (
    SELECT *, if(prediction < 0, 0, prediction) AS p FROM stored
)
SELECT id, count(p)::INTEGER AS n_members, exp(avg(p)) - 1 AS cost FROM clamped GROUP BY id
