-- The mean and spread of costs and the number of quotes of each quote's categories.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
described AS (
    SELECT id, cost, coalesce(COLUMNS(['supplier', 'material_id', 'component_id_1']), ' ')
    FROM quotes
    LEFT JOIN tube USING (tube_assembly_id)
    LEFT JOIN bill_of_materials USING (tube_assembly_id)
)
SELECT
    id,
    coalesce(avg(cost) OVER s, avg(cost) OVER ()) AS mean_supplier,
    if(count(cost) OVER s > 0, stddev_samp(cost) OVER s, stddev_samp(cost) OVER ())
        AS sdev_supplier,
    count(*) OVER s AS count_supplier,
    coalesce(avg(cost) OVER m, avg(cost) OVER ()) AS mean_material_id,
    if(count(cost) OVER m > 0, stddev_samp(cost) OVER m, stddev_samp(cost) OVER ())
        AS sdev_material_id,
    count(*) OVER m AS count_material_id,
    coalesce(avg(cost) OVER c, avg(cost) OVER ()) AS mean_component_id_1,
    if(count(cost) OVER c > 0, stddev_samp(cost) OVER c, stddev_samp(cost) OVER ())
        AS sdev_component_id_1,
    count(*) OVER c AS count_component_id_1
FROM described
WINDOW
    s AS (PARTITION BY supplier),
    m AS (PARTITION BY material_id),
    c AS (PARTITION BY component_id_1)
