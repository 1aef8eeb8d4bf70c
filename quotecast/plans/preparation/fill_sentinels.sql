-- Fully described assemblies, with named placeholders for what is missing.
WITH result AS (
    SELECT
        tube_assembly_id,
        coalesce(material_id, 'SP-Nan') AS material_id,
        coalesce(component_id_1, 'C-Nan-0') AS component_id_1,
        coalesce(component_id_2, 'C-Nan-1') AS component_id_2,
        coalesce(component_id_3, 'C-Nan-2') AS component_id_3,
        coalesce(component_id_4, 'C-Nan-3') AS component_id_4,
        coalesce(component_id_5, 'C-Nan-4') AS component_id_5,
        coalesce(component_id_6, 'C-Nan-5') AS component_id_6,
        coalesce(component_id_7, 'C-Nan-6') AS component_id_7,
        coalesce(component_id_8, 'C-Nan-7') AS component_id_8,
        coalesce(COLUMNS('^quantity_'), 0),
        coalesce(COLUMNS('^spec'), 'Spec-Nan')
    FROM tube
    JOIN bill_of_materials USING (tube_assembly_id)
    JOIN specs USING (tube_assembly_id)
)
SELECT
    tube_assembly_id, material_id, component_id_1, quantity_1, component_id_2, quantity_2,
    component_id_3, quantity_3, component_id_4, quantity_4, component_id_5, quantity_5,
    component_id_6, quantity_6, component_id_7, quantity_7, component_id_8, quantity_8, spec1,
    spec2, spec3, spec4, spec5, spec6, spec7, spec8, spec9, spec10
FROM result
