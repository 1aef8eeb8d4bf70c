-- The calendar fields of every quote's date.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
)
SELECT
    id,
    year(quote_date)::INTEGER AS year,
    quarter(quote_date)::INTEGER AS quarter,
    month(quote_date)::INTEGER AS month,
    day(quote_date)::INTEGER AS day,
    dayofyear(quote_date)::INTEGER AS dayofyear,
    isodow(quote_date)::INTEGER - 1 AS dayofweek,
    12 * year + month AS cum_month,
    weekofyear(quote_date)::INTEGER AS iso_week,
    (dayofyear - 1) // 7 + 1 AS week
FROM quotes
