-- The main feature table, with every text column as its sorted rank.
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
filled AS (
    SELECT
        id,
        tube_assembly_id,
        CASE WHEN cost >= 0 THEN ln(1 + cost) END AS label,
        coalesce(COLUMNS('^(supplier|bracket_|material_|end_|forming_|component_)'), ' '),
        coalesce(COLUMNS('^(annual_usage|.*quantity.*|num_.*|other)$'), 0),
        coalesce(COLUMNS(['diameter', 'wall', 'length', 'bend_radius', 'weight']), 0),
        coalesce(year(quote_date), 0)::INTEGER AS year,
        coalesce(month(quote_date), 0)::INTEGER AS month,
        count(*) OVER (PARTITION BY tube_assembly_id) AS count_tube_assembly_id
    FROM quotes
    LEFT JOIN tubes USING (tube_assembly_id)
    LEFT JOIN bill_of_materials USING (tube_assembly_id)
    LEFT JOIN weights USING (tube_assembly_id)
),
derived AS (
    SELECT
        *,
        12 * year + month AS cum_month,
        (4 * wall * diameter - 4 * wall ** 2) * length AS volume,
        diameter ** 2 / 4 * length AS volume_full
    FROM filled
),
result AS (
    SELECT
        id,
        label,
        COLUMNS('^(annual_usage|.*quantity.*|num_.*|other|count_.*|year|.*month)$'),
        COLUMNS('^(diameter|wall|length|bend_radius|weight|volume.*)$'),
        dense_rank() OVER (
            ORDER BY COLUMNS('^(supplier|bracket_|material_|end_|forming_|component_)')
        )::INTEGER - 1
    FROM derived
)
SELECT
    id, label, supplier, annual_usage, min_order_quantity, bracket_pricing, quantity, material_id,
    diameter, wall, length, num_bends, bend_radius, end_a_1x, end_a_2x, end_x_1x, end_x_2x, end_a,
    end_x, num_boss, num_bracket, other, component_id_1, quantity_1, component_id_2, quantity_2,
    component_id_3, quantity_3, component_id_4, quantity_4, component_id_5, quantity_5,
    component_id_6, quantity_6, component_id_7, quantity_7, component_id_8, quantity_8, forming_a,
    forming_x, year, month, cum_month, volume, volume_full, weight, count_tube_assembly_id
FROM result
