-- The fully described quotes, with counts in place of their categories.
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
component_counts AS (
    SELECT
        tube_assembly_id,
        max(n) FILTER (slot = 1) AS component_id_1,
        max(n) FILTER (slot = 2) AS component_id_2,
        max(n) FILTER (slot = 3) AS component_id_3,
        max(n) FILTER (slot = 4) AS component_id_4,
        max(n) FILTER (slot = 5) AS component_id_5,
        max(n) FILTER (slot = 6) AS component_id_6,
        max(n) FILTER (slot = 7) AS component_id_7,
        max(n) FILTER (slot = 8) AS component_id_8,
        sum(n)::BIGINT AS component_sum
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM component_slots)
    GROUP BY ALL
),
spec_counts AS (
    SELECT
        tube_assembly_id,
        max(n) FILTER (slot = 1) AS spec1,
        max(n) FILTER (slot = 2) AS spec2,
        max(n) FILTER (slot = 3) AS spec3,
        max(n) FILTER (slot = 4) AS spec4,
        max(n) FILTER (slot = 5) AS spec5,
        max(n) FILTER (slot = 6) AS spec6,
        max(n) FILTER (slot = 7) AS spec7,
        max(n) FILTER (slot = 8) AS spec8,
        max(n) FILTER (slot = 9) AS spec9,
        max(n) FILTER (slot = 10) AS spec10,
        sum(n)::BIGINT AS spec_sum
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM spec_slots)
    GROUP BY ALL
),
supplier_counts AS (
    SELECT id, count(*) OVER (PARTITION BY supplier) AS n FROM quotes
),
material_counts AS (
    SELECT id, count(*) OVER (PARTITION BY material_id) AS n
    FROM quotes JOIN tube USING (tube_assembly_id)
),
result AS (
    SELECT
        id,
        CASE WHEN cost >= 0 THEN ln(1 + cost) END AS label,
        supplier_counts.n AS supplier,
        material_counts.n AS material_id,
        COLUMNS('^(annual_usage|min_order_quantity|quantity|num_.*|other)$'),
        COLUMNS(['diameter', 'wall', 'length', 'bend_radius']),
        COLUMNS('^quantity_'),
        coalesce(annual_usage <> 0, false)::INTEGER AS is_annual_usage,
        coalesce(min_order_quantity <> 0, false)::INTEGER AS is_min_order_quantity,
        coalesce(lower(COLUMNS('^(bracket_pricing|forming_.)$')) = 'yes', false)::INTEGER,
        coalesce(lower(COLUMNS('^end_._.x$')) = 'y', false)::INTEGER,
        year(quote_date)::INTEGER AS year,
        month(quote_date)::INTEGER AS month,
        day(quote_date)::INTEGER AS day,
        dayofyear(quote_date)::INTEGER AS dayofyear,
        isodow(quote_date)::INTEGER - 1 AS dayofweek,
        (4 * wall * diameter - 4 * wall ** 2) * length AS volume,
        component_counts.* EXCLUDE (tube_assembly_id),
        spec_counts.* EXCLUDE (tube_assembly_id)
    FROM quotes
    JOIN supplier_counts USING (id)
    JOIN material_counts USING (id)
    JOIN tubes USING (tube_assembly_id)
    JOIN bill_of_materials USING (tube_assembly_id)
    JOIN component_counts USING (tube_assembly_id)
    JOIN spec_counts USING (tube_assembly_id)
)
SELECT
    id, label, supplier, annual_usage, min_order_quantity, quantity, bracket_pricing,
    is_annual_usage, is_min_order_quantity, year, month, day, dayofyear, dayofweek, material_id,
    diameter, wall, length, bend_radius, volume, num_bends, num_boss, num_bracket, other, end_a_1x,
    end_a_2x, end_x_1x, end_x_2x, forming_a, forming_x, component_id_1, quantity_1, component_id_2,
    quantity_2, component_id_3, quantity_3, component_id_4, quantity_4, component_id_5, quantity_5,
    component_id_6, quantity_6, component_id_7, quantity_7, component_id_8, quantity_8,
    component_sum, spec1, spec2, spec3, spec4, spec5, spec6, spec7, spec8, spec9, spec10, spec_sum
FROM result
