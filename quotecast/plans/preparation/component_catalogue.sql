-- Every component of the families once, and the placeholder, with their names.
WITH listed AS (
    SELECT DISTINCT
        component_id,
        family,
        if(family = 'other', 'CPT-9999', component_type_id) AS component_type_id,
        coalesce(weight, 0) AS weight
    FROM comp_families
    WHERE component_id <> '9999'
    UNION ALL
    SELECT '9999', NULL, 'CPT-9999', 1e-6
)
SELECT * FROM listed LEFT JOIN components USING (component_id)
