-- The nonzero cells of the hand-picked features, numbered in the order they are picked.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
joined AS (
    SELECT *, 1 AS intercept FROM quotes LEFT JOIN tube USING (tube_assembly_id)
),
sources AS (
    SELECT unnest(names) AS source, generate_subscripts(names, 1) AS turn
    FROM (
        SELECT [
            'intercept', 'supplier', 'annual_usage', 'min_order_quantity', 'bracket_pricing',
            'quantity', 'material_id', 'diameter', 'wall', 'length', 'end_a_1x', 'end_a_2x', 'end_a'
        ] AS names
    )
),
cells AS (
    SELECT id, source, source AS feature, value
    FROM joined UNPIVOT INCLUDE NULLS (
        value FOR source IN (
            intercept, annual_usage, min_order_quantity, quantity, diameter, wall, length
        )
    )
    UNION ALL
    SELECT id, source, source || '_' || level, 1
    FROM joined UNPIVOT (
        level FOR source IN (supplier, bracket_pricing, material_id, end_a_1x, end_a_2x, end_a)
    )
)
SELECT id, dense_rank() OVER (ORDER BY turn, feature)::INTEGER - 1 AS position, feature, value
FROM cells JOIN sources USING (source)
QUALIFY value <> 0
