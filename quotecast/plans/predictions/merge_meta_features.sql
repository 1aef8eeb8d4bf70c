-- Every quote's label, stored predictions and raw features.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
component_slots AS (
    SELECT
        tube_assembly_id,
        unnest(range(1, 9))::INTEGER AS slot,
        unnest([*COLUMNS('^component_id_')]) AS item,
        unnest([*COLUMNS('^quantity_')]) AS quantity
    FROM bill_of_materials
),
unit_weights AS (
    SELECT DISTINCT component_id AS item, weight FROM comp_families WHERE component_id <> '9999'
    UNION ALL
    SELECT '9999', 1e-6
),
weights AS (
    SELECT tube_assembly_id, sum(quantity * weight) AS weight
    FROM component_slots JOIN unit_weights USING (item)
    GROUP BY ALL
),
forest AS (
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, * EXCLUDE (row_id, set_name)
    FROM meta_forest
),
boosted AS (
    SELECT DISTINCT if(set_name = 'train', -row_id, row_id) AS id, * EXCLUDE (row_id, set_name)
    FROM meta_boosted
),
result AS (
    SELECT
        id,
        CASE WHEN cost >= 0 THEN ln(1 + cost) END AS label,
        COLUMNS('^(forest|extra|onehot|label)_'),
        list_count([*COLUMNS('^(forest|extra|onehot|label)_')]) = 10 AS complete,
        coalesce(COLUMNS('^(annual_usage|.*quantity|num_bends|length|weight)$'), 0),
        coalesce(12 * year(quote_date) + month(quote_date), 0)::INTEGER AS cum_month,
        dense_rank() OVER (ORDER BY coalesce(quotes.supplier, ' '))::INTEGER - 1 AS supplier,
        coalesce((4 * wall * diameter - 4 * wall ** 2) * length, 0) AS volume
    FROM quotes
    LEFT JOIN (SELECT * REPLACE (coalesce(diameter, 0) AS diameter) FROM tube)
        USING (tube_assembly_id)
    LEFT JOIN weights USING (tube_assembly_id)
    LEFT JOIN forest USING (id)
    LEFT JOIN boosted USING (id)
)
SELECT
    id, label, forest_1, forest_2, extra_1, extra_2, onehot_1, onehot_2, onehot_3, label_1, label_2,
    label_3, complete, annual_usage, min_order_quantity, quantity, num_bends, cum_month, supplier,
    length, volume, weight
FROM result
