-- How many quotes and assemblies of each set are found in each target table.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
found AS (
    SELECT
        if(id < 0, 'train', 'test') AS set_name,
        tube_assembly_id AS assembly,
        assembly IN (SELECT tube_assembly_id FROM tube) AS tube,
        assembly IN (SELECT tube_assembly_id FROM bill_of_materials) AS bill_of_materials,
        assembly IN (SELECT tube_assembly_id FROM specs) AS specs,
        CASE
            WHEN id < 0 THEN assembly IN (SELECT tube_assembly_id FROM test_set)
            ELSE assembly IN (SELECT tube_assembly_id FROM train_set)
        END AS other_set
    FROM quotes
)
SELECT
    set_name,
    target,
    count(*) FILTER (is_found) AS matched_quotes,
    count(*) FILTER (NOT is_found) AS unmatched_quotes,
    count(DISTINCT assembly) FILTER (is_found) AS matched_assemblies,
    count(DISTINCT assembly) FILTER (NOT is_found) AS unmatched_assemblies
FROM found UNPIVOT (is_found FOR target IN (tube, bill_of_materials, specs, other_set))
GROUP BY ALL
