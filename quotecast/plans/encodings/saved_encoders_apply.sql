-- Codes, counts and mean costs from the priced quotes, applied to the unpriced ones.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
described AS (
    SELECT id, cost, coalesce(COLUMNS(['supplier', 'material_id']), ' ')
    FROM quotes LEFT JOIN tube USING (tube_assembly_id)
),
levels AS (
    SELECT
        column_name,
        value,
        row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code,
        count(*) AS n,
        avg(cost) AS mean
    FROM described UNPIVOT (value FOR column_name IN (supplier, material_id))
    WHERE id < 0
    GROUP BY column_name, value
)
SELECT
    id,
    coalesce(s.code, -1) AS code_supplier,
    coalesce(s.n, 0) AS count_supplier,
    coalesce(s.mean, -999) AS mean_supplier,
    coalesce(m.code, -1) AS code_material_id,
    coalesce(m.n, 0) AS count_material_id,
    coalesce(m.mean, -999) AS mean_material_id
FROM described
LEFT JOIN levels AS s ON s.column_name = 'supplier' AND s.value = supplier
LEFT JOIN levels AS m ON m.column_name = 'material_id' AND m.value = material_id
WHERE id > 0
