-- The number and share of nulls in every column of the enriched quotes.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
tubes AS (
    SELECT tube.*, a.forming AS forming_a, x.forming AS forming_x
    FROM tube
    LEFT JOIN tube_end_form AS a ON a.end_form_id = end_a
    LEFT JOIN tube_end_form AS x ON x.end_form_id = end_x
),
enriched AS (
    SELECT *
    FROM quotes
    LEFT JOIN tubes USING (tube_assembly_id)
    LEFT JOIN bill_of_materials USING (tube_assembly_id)
    LEFT JOIN specs USING (tube_assembly_id)
),
filled AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (id))) FROM enriched
)
SELECT column_name, n_rows, n_rows - n_filled AS n_null, n_null / n_rows AS null_share
FROM filled UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
