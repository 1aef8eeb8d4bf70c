-- The 0/1 features of every quote.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
tubes AS (
    SELECT tube.*, a.forming AS forming_a, x.forming AS forming_x
    FROM (
        SELECT * REPLACE (
            if(end_a = 'NONE', '9999', end_a) AS end_a, if(end_x = 'NONE', '9999', end_x) AS end_x
        )
        FROM tube
    ) AS tube
    LEFT JOIN tube_end_form AS a ON a.end_form_id = end_a
    LEFT JOIN tube_end_form AS x ON x.end_form_id = end_x
),
result AS (
    SELECT
        id,
        coalesce(annual_usage <> 0, false)::INTEGER AS is_annual_usage,
        coalesce(min_order_quantity <> 0, false)::INTEGER AS is_min_order_quantity,
        coalesce(lower(COLUMNS('^(bracket_pricing|forming_.)$')) = 'yes', false)::INTEGER,
        coalesce(lower(COLUMNS('^end_._.x$')) = 'y', false)::INTEGER
    FROM quotes LEFT JOIN tubes USING (tube_assembly_id)
)
SELECT
    id, is_annual_usage, is_min_order_quantity, bracket_pricing, end_a_1x, end_a_2x, end_x_1x,
    end_x_2x, forming_a, forming_x
FROM result
