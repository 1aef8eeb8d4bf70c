-- A basic feature table of the quotes that have a tube.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY supplier) AS supplier_count FROM quotes
)
SELECT
    id,
    id < 0 AS is_train,
    CASE WHEN cost >= 0 THEN ln(1 + cost) END AS label,
    quantity,
    year(quote_date)::INTEGER AS year,
    month(quote_date)::INTEGER AS month,
    supplier_count,
    (4 * wall * diameter - 4 * wall ** 2) * length AS volume
FROM counted JOIN tube USING (tube_assembly_id)
