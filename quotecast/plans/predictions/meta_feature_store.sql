-- Every stored prediction once.
WITH stored AS (
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_boosted
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
    UNION ALL
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_forest
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
)
SELECT * FROM stored WHERE prediction IS NOT NULL
