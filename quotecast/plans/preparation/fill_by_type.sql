-- Quotes and their tubes, with a space for missing text and 0 for missing numbers.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
result AS (
    SELECT
        id,
        tube_assembly_id,
        quote_date,
        cost,
        coalesce(COLUMNS('^(supplier|bracket_pricing|material_id|end_.*)$'), ' '),
        coalesce(COLUMNS('^(annual_usage|.*quantity|num_.*|other)$'), 0),
        coalesce(COLUMNS(['diameter', 'wall', 'length', 'bend_radius']), 0)
    FROM quotes LEFT JOIN tube USING (tube_assembly_id)
)
SELECT
    id, tube_assembly_id, supplier, quote_date, annual_usage, min_order_quantity, bracket_pricing,
    quantity, cost, material_id, diameter, wall, length, num_bends, bend_radius, end_a_1x, end_a_2x,
    end_x_1x, end_x_2x, end_a, end_x, num_boss, num_bracket, other
FROM result
