-- The positions of every assembly's specs, and how many slots hold each.
WITH spec_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 11))::INTEGER AS slot,
        unnest([*COLUMNS('^spec')]) AS item
    FROM specs
),
held AS (
    SELECT
        tube_assembly_id,
        dense_rank() OVER (ORDER BY item)::INTEGER - 1 AS place,
        count(*)::INTEGER AS n
    FROM spec_slots
    WHERE item IS NOT NULL
    GROUP BY tube_assembly_id, item
)
SELECT
    tube_assembly_id,
    (SELECT count(DISTINCT item) FROM spec_slots)::INTEGER AS width,
    coalesce(list(place ORDER BY place) FILTER (n > 0), []) AS positions,
    coalesce(list(n ORDER BY place) FILTER (n > 0), []) AS counts
FROM specs LEFT JOIN held USING (tube_assembly_id)
GROUP BY tube_assembly_id
