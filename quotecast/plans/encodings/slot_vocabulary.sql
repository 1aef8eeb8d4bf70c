-- The components and specs in use, in sorted order, with how often they are used.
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
    kind,
    item,
    row_number() OVER (PARTITION BY kind ORDER BY item)::INTEGER - 1 AS position,
    count(*) AS n_slots,
    count(DISTINCT tube_assembly_id) AS n_assemblies
FROM filled
GROUP BY kind, item
