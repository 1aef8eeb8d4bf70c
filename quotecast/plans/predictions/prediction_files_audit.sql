-- How every result file compares with the quotes to price.
WITH matching AS (
    SELECT * FROM prediction_files WHERE file_name SIMILAR TO 'results/[^/]*\.csv'
)
SELECT
    file_name,
    count(*) AS n_rows,
    count(DISTINCT matching.id) AS n_ids,
    (SELECT count(*) FROM test_set) - count(DISTINCT test_set.id) AS missing_ids,
    n_ids - count(DISTINCT test_set.id) AS unknown_ids,
    count(*) FILTER (cost IS NULL) AS null_costs,
    count(*) FILTER (cost < 0) AS negative_costs,
    avg(cost) AS mean_cost,
    list_sort(list(matching.id)) = (SELECT list_sort(list(id)) FROM test_set)
        AND null_costs = 0 AND negative_costs = 0 AS complete
FROM matching LEFT JOIN test_set ON test_set.id = matching.id
GROUP BY file_name
