-- The error of every stored member, and of their mean, on the labelled quotes.
WITH stored AS (
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_boosted
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
    UNION ALL
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, member, prediction
    FROM meta_forest
    UNPIVOT INCLUDE NULLS (prediction FOR member IN (COLUMNS(* EXCLUDE (row_id, set_name))))
),
with_mean AS (
    SELECT * FROM stored
    UNION ALL
    SELECT id, 'mean', avg(prediction) FROM stored GROUP BY id
),
errors AS (
    SELECT member, prediction - ln(1 + cost) AS error
    FROM with_mean LEFT JOIN (SELECT * FROM train_set WHERE cost >= 0) ON id = -row_no
)
SELECT member, count(error) AS n_quotes, sqrt(avg(error ** 2)) AS rmsle
FROM errors
GROUP BY member
