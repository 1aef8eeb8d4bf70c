-- The nonzero quantities of every assembly's listed components; the last slot wins.
WITH component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
),
listed AS (
    SELECT component_id AS item, row_number() OVER (ORDER BY component_id)::INTEGER - 1 AS place
    FROM components
),
held AS (
    SELECT tube_assembly_id, place, arg_max(coalesce(quantity, 0), slot) AS amount
    FROM component_slots JOIN listed USING (item)
    GROUP BY ALL
)
SELECT
    tube_assembly_id,
    (SELECT count(*) FROM components)::INTEGER AS width,
    coalesce(list(place ORDER BY place) FILTER (amount <> 0), []) AS positions,
    coalesce(list(amount ORDER BY place) FILTER (amount <> 0), []) AS quantities
FROM bill_of_materials LEFT JOIN held USING (tube_assembly_id)
GROUP BY tube_assembly_id
