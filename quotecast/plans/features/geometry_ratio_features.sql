-- The volumes and ratios of every quote, with missing inputs read as 0.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
),
unit_weights AS (
    SELECT DISTINCT component_id AS item, weight FROM comp_families WHERE component_id <> '9999'
    UNION ALL
    SELECT '9999', 1e-6
),
weights AS (
    SELECT tube_assembly_id, sum(quantity * weight) AS weight
    FROM component_slots JOIN unit_weights USING (item)
    GROUP BY ALL
),
inputs AS (
    SELECT
        id,
        coalesce(year(quote_date), 0)::DOUBLE AS year,
        coalesce(COLUMNS('^(quantity|diameter|wall|length|num_bends|weight)$'), 0)::DOUBLE
    FROM quotes
    LEFT JOIN tube USING (tube_assembly_id)
    LEFT JOIN weights USING (tube_assembly_id)
)
SELECT
    id,
    (4 * wall * diameter - 4 * wall ** 2) * length AS volume,
    diameter ** 2 / 4 * length AS volume_full,
    diameter ** 2 AS dsq,
    weight / nullif(quantity, 0) AS wtqty,
    length / nullif(quantity, 0) AS length_quant,
    num_bends / nullif(quantity, 0) AS bends_quant,
    wall / nullif(diameter, 0) AS walldia,
    quantity ** 2 AS qty2,
    2015 - year AS age,
    1 / nullif(age, 0) AS inv_age,
    1 / nullif(dsq, 0) AS invdia,
    dsq / nullif(length, 0) AS dsq_length
FROM inputs
