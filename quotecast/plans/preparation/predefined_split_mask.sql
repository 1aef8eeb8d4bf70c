-- The priced quotes, with the costs of test assemblies moved aside.
WITH marked AS (
    SELECT *, tube_assembly_id IN (SELECT tube_assembly_id FROM test_set) AS listed FROM train_set
)
SELECT
    row_no,
    tube_assembly_id,
    if(listed, 0, -1) AS fold,
    if(listed, NULL, cost) AS cost,
    CASE WHEN listed AND marked.cost >= 0 THEN ln(1 + marked.cost) END AS truth
FROM marked
