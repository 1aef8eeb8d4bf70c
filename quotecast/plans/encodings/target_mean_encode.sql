-- The mean cost of each labelled quote's categories.
SELECT
    -row_no AS id,
    avg(cost) OVER (PARTITION BY coalesce(supplier, ' ')) AS supplier,
    avg(cost) OVER (PARTITION BY coalesce(material_id, ' ')) AS material_id,
    avg(cost) OVER (PARTITION BY coalesce(component_id_1, ' ')) AS component_id_1
FROM train_set
LEFT JOIN tube USING (tube_assembly_id)
LEFT JOIN bill_of_materials USING (tube_assembly_id)
WHERE cost >= 0
