-- The quotes that have all their dimension rows.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
tubes AS (
    SELECT tube.*, a.forming AS forming_a, x.forming AS forming_x
    FROM (
        SELECT * REPLACE (
            if(end_a = 'NONE', '9999', end_a) AS end_a, if(end_x = 'NONE', '9999', end_x) AS end_x
        )
        FROM tube
    ) AS tube
    JOIN tube_end_form AS a ON a.end_form_id = end_a
    JOIN tube_end_form AS x ON x.end_form_id = end_x
),
result AS (
    SELECT *
    FROM quotes
    JOIN tubes USING (tube_assembly_id)
    JOIN bill_of_materials USING (tube_assembly_id)
    JOIN specs USING (tube_assembly_id)
)
SELECT
    id, tube_assembly_id, supplier, quote_date, annual_usage, min_order_quantity, bracket_pricing,
    quantity, cost, material_id, diameter, wall, length, num_bends, bend_radius, end_a_1x, end_a_2x,
    end_x_1x, end_x_2x, end_a, end_x, num_boss, num_bracket, other, component_id_1, quantity_1,
    component_id_2, quantity_2, component_id_3, quantity_3, component_id_4, quantity_4,
    component_id_5, quantity_5, component_id_6, quantity_6, component_id_7, quantity_7,
    component_id_8, quantity_8, spec1, spec2, spec3, spec4, spec5, spec6, spec7, spec8, spec9,
    spec10, forming_a, forming_x
FROM result
