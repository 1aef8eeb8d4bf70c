-- The nonzero cells of the wide matrix of the fully described quotes.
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
component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
),
spec_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 11))::INTEGER AS slot,
        unnest([*COLUMNS('^spec')]) AS item
    FROM specs
),
kept AS (
    SELECT *
    FROM quotes
    JOIN tubes USING (tube_assembly_id)
    JOIN bill_of_materials USING (tube_assembly_id)
    JOIN specs USING (tube_assembly_id)
),
numbers AS (
    SELECT
        id,
        COLUMNS('^(annual_usage|min_order_quantity|quantity|num_.*|other)$'),
        COLUMNS(['diameter', 'wall', 'length', 'bend_radius']),
        coalesce(annual_usage <> 0, false)::INTEGER AS is_annual_usage,
        coalesce(min_order_quantity <> 0, false)::INTEGER AS is_min_order_quantity,
        coalesce(lower(COLUMNS('^(bracket_pricing|forming_.)$')) = 'yes', false)::INTEGER,
        coalesce(lower(COLUMNS('^end_._.x$')) = 'y', false)::INTEGER,
        year(quote_date)::INTEGER AS year,
        month(quote_date)::INTEGER AS month,
        day(quote_date)::INTEGER AS day,
        dayofyear(quote_date)::INTEGER AS dayofyear,
        isodow(quote_date)::INTEGER - 1 AS dayofweek,
        (4 * wall * diameter - 4 * wall ** 2) * length AS volume
    FROM kept
),
cells AS (
    SELECT id, feature, value
    FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT id, name || '_' || level, 1
    FROM kept UNPIVOT (level FOR name IN (supplier, material_id))
    UNION ALL
    SELECT DISTINCT id, 'spec_' || item, 1
    FROM kept JOIN spec_slots USING (tube_assembly_id)
    WHERE item IS NOT NULL
    UNION ALL
    SELECT id, 'comp_' || item, arg_max(coalesce(component_slots.quantity, 0), slot)
    FROM kept JOIN component_slots USING (tube_assembly_id)
    WHERE item IN (SELECT component_id FROM components)
    GROUP BY id, item
)
SELECT * FROM cells WHERE value <> 0
