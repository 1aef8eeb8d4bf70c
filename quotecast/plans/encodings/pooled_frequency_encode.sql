-- How often each component slot's value occurs in any slot.
WITH component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n FROM component_slots
)
SELECT
    tube_assembly_id,
    max(n) FILTER (slot = 1) AS freq_1,
    max(n) FILTER (slot = 2) AS freq_2,
    max(n) FILTER (slot = 3) AS freq_3,
    max(n) FILTER (slot = 4) AS freq_4,
    max(n) FILTER (slot = 5) AS freq_5,
    max(n) FILTER (slot = 6) AS freq_6,
    max(n) FILTER (slot = 7) AS freq_7,
    max(n) FILTER (slot = 8) AS freq_8,
    sum(n)::BIGINT AS sum_cols
FROM counted
GROUP BY ALL
