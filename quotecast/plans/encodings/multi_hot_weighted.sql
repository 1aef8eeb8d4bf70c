-- The total quantity of every component in every assembly.
WITH component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
)
SELECT
    tube_assembly_id,
    item AS component_id,
    dense_rank() OVER (ORDER BY item)::INTEGER - 1 AS position,
    coalesce(sum(quantity), 0) AS quantity
FROM component_slots
WHERE item IS NOT NULL
GROUP BY tube_assembly_id, item
