-- Smoothed mean costs of the supplier and the assembly of every unpriced quote.
WITH suppliers AS (
    SELECT coalesce(supplier, ' ') AS value, sum(cost) AS total, count(cost) AS n
    FROM train_set
    GROUP BY ALL
),
assemblies AS (
    SELECT tube_assembly_id AS value, sum(cost) AS total, count(cost) AS n
    FROM train_set
    GROUP BY ALL
),
result AS (
    SELECT
        id,
        coalesce(s.n, 0) AS count_supplier,
        coalesce(a.n, 0) AS count_tube_assembly_id,
        (coalesce(s.total, 0) + 10 * (SELECT avg(cost) FROM train_set))
            / (count_supplier + 10) AS mean_supplier,
        (coalesce(a.total, 0) + 10 * (SELECT avg(cost) FROM train_set))
            / (count_tube_assembly_id + 10) AS mean_tube_assembly_id
    FROM test_set
    LEFT JOIN suppliers AS s ON s.value = coalesce(supplier, ' ')
    LEFT JOIN assemblies AS a ON a.value = tube_assembly_id
)
SELECT
    id, mean_supplier, count_supplier, mean_tube_assembly_id, count_tube_assembly_id
FROM result
