-- Both quote sets, with the priced quotes numbered -1 to -n in order of arrival.
WITH result AS (
    SELECT -row_number() OVER (ORDER BY row_no) AS id, true AS is_train, * FROM train_set
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM test_set
)
SELECT
    id, row_no, is_train, tube_assembly_id, supplier, quote_date, annual_usage, min_order_quantity,
    bracket_pricing, quantity, cost
FROM result
