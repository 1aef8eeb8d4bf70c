-- Every id's total cost over the result files, divided by the number of files.
WITH matching AS (
    SELECT * FROM prediction_files WHERE file_name SIMILAR TO 'results/[^/]*\.csv'
)
SELECT
    id,
    count(cost) AS n_values,
    coalesce(sum(cost), 0) / (SELECT count(DISTINCT file_name) FROM matching) AS cost
FROM matching
GROUP BY id
