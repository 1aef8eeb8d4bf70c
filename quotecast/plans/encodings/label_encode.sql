-- The zero-based sorted rank of each quote's categories, and -1 for null.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
)
SELECT
    id,
    if(tube_assembly_id IS NULL, 0, dense_rank() OVER (ORDER BY tube_assembly_id)) - 1
        AS code_tube_assembly_id,
    if(supplier IS NULL, 0, dense_rank() OVER (ORDER BY supplier)) - 1
        AS code_supplier,
    if(bracket_pricing IS NULL, 0, dense_rank() OVER (ORDER BY bracket_pricing)) - 1
        AS code_bracket_pricing,
    if(material_id IS NULL, 0, dense_rank() OVER (ORDER BY material_id)) - 1
        AS code_material_id
FROM quotes LEFT JOIN tube USING (tube_assembly_id)
