-- The nonzero cells of the matrix with indicators for every text column and slot.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
joined AS (
    SELECT *
    FROM quotes
    LEFT JOIN tube USING (tube_assembly_id)
    LEFT JOIN bill_of_materials USING (tube_assembly_id)
    LEFT JOIN specs USING (tube_assembly_id)
),
numbers AS (
    SELECT
        id,
        COLUMNS('^(annual_usage|min_order_quantity|quantity|num_.*|other)$'),
        COLUMNS(['diameter', 'wall', 'length', 'bend_radius']),
        COLUMNS('^quantity_'),
        year(quote_date) AS year,
        month(quote_date) AS month,
        weekofyear(quote_date) AS iso_week
    FROM joined
)
SELECT id, feature, value
FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
WHERE value <> 0
UNION ALL
SELECT id, name || '_' || coalesce(level, ' '), 1
FROM joined UNPIVOT INCLUDE NULLS (
    level FOR name IN (COLUMNS('^(supplier|bracket_|material_|end_|component_|spec)'))
)
