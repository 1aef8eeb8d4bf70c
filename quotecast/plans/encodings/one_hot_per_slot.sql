-- The ones of the matrix with a feature for every item in every slot.
WITH component_slots AS (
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
filled AS (
    SELECT 'component' AS kind, * FROM component_slots WHERE item IS NOT NULL
    UNION ALL BY NAME
    SELECT 'spec' AS kind, * FROM spec_slots WHERE item IS NOT NULL
)
SELECT
    tube_assembly_id,
    if(kind = 'spec', 'spec', 'component_id_') || slot || '_' || item AS feature,
    dense_rank() OVER (ORDER BY kind, slot, item)::INTEGER - 1 AS position
FROM filled
