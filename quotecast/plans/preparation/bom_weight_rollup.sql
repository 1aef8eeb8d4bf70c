-- The weight of every bill of materials.
WITH component_slots AS (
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
)
SELECT
    tube_assembly_id,
    coalesce(sum(quantity * weight), 0) AS weight,
    count(item)::INTEGER AS n_slots,
    (count(item) - count(unit_weights.weight))::INTEGER AS n_unweighed
FROM component_slots LEFT JOIN unit_weights USING (item)
GROUP BY ALL
