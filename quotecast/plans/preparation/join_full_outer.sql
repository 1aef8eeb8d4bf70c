-- Every quote, unquoted assembly and unused end form, the last two under the id 0.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
)
SELECT * REPLACE (coalesce(id, 0) AS id)
FROM quotes
FULL JOIN tube USING (tube_assembly_id)
FULL JOIN bill_of_materials USING (tube_assembly_id)
FULL JOIN specs USING (tube_assembly_id)
FULL JOIN tube_end_form AS a (end_a, forming_a) USING (end_a)
FULL JOIN tube_end_form AS x (end_x, forming_x) USING (end_x)
