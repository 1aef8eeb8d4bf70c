-- How many quotes share each quote's assembly, supplier and material.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
)
SELECT
    id,
    tube_assembly_id,
    count(*) OVER (PARTITION BY tube_assembly_id) AS count_tube_assembly_id,
    count(*) OVER (PARTITION BY supplier) AS count_supplier,
    count(*) OVER (PARTITION BY material_id) AS count_material_id
FROM quotes LEFT JOIN tube USING (tube_assembly_id)
