-- The ones of the one-hot matrix of supplier, pricing mode and material.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
ones AS (
    SELECT
        id,
        column_name,
        value,
        list_position(['supplier', 'bracket_pricing', 'material_id'], column_name) AS block,
        value = min(value) OVER (PARTITION BY column_name) AS is_first
    FROM (SELECT * FROM quotes LEFT JOIN tube USING (tube_assembly_id))
    UNPIVOT (value FOR column_name IN (supplier, bracket_pricing, material_id))
)
SELECT
    id,
    column_name,
    column_name || '_' || value AS feature,
    dense_rank() OVER (ORDER BY block, value)::INTEGER - 1 AS position,
    if(is_first, NULL, dense_rank() OVER (ORDER BY is_first, block, value)::INTEGER - 1)
        AS position_drop_first
FROM ones
