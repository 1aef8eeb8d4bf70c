-- Four averages of all of every quote's stored predictions, as prices.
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
SELECT
    id,
    count(p)::INTEGER AS n_members,
    exp(median(p)) - 1 AS cost_median,
    exp(avg(p)) - 1 AS cost_mean,
    if(min(p) = 0, 0, exp(geomean(nullif(p, 0))) - 1) AS cost_geometric,
    if(min(p) = 0, 0, exp(1 / avg(1 / nullif(p, 0))) - 1) AS cost_harmonic
FROM clamped
GROUP BY id
