-- Every delivered file with its layout, the columns it lacks or adds, and its line counts.
WITH lines AS (
    SELECT DISTINCT
        file_name,
        line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM csv_inbox
    WHERE line_no = 1 OR line_text <> ''
),
files AS (
    SELECT
        file_name,
        fields AS header,
        CASE
            WHEN starts_with(file_name, 'train_set') THEN 'train_set'
            WHEN starts_with(file_name, 'test_set') THEN 'test_set'
            WHEN file_name SIMILAR TO 'comp_.+-\d+\.csv' THEN 'component'
            ELSE 'unknown'
        END AS kind,
        CASE
            WHEN kind = 'unknown' THEN []
            WHEN file_name SIMILAR TO 'comp_other-\d+\.csv' THEN ['component_id', 'weight']
            WHEN kind = 'component' THEN ['component_id', 'weight', 'component_type_id']
            ELSE [
                'tube_assembly_id', 'supplier', 'quote_date', 'annual_usage', 'min_order_quantity',
                'bracket_pricing', 'quantity', if(kind = 'train_set', 'cost', 'id')
            ]
        END AS expected
    FROM lines
    WHERE line_no = 1
),
counts AS (
    SELECT
        file_name,
        count(*) FILTER (line_no > 1) AS n_lines,
        count(*) FILTER (len(fields) <> len(header)) AS n_bad_width
    FROM lines JOIN files USING (file_name)
    GROUP BY file_name
)
SELECT
    file_name,
    kind,
    header,
    min(file_name) OVER (PARTITION BY kind, header) AS layout,
    list_sort([name FOR name IN expected IF NOT list_contains(header, name)]) AS missing_columns,
    list_sort([name FOR name IN header IF NOT list_contains(expected, name)]) AS extra_columns,
    n_lines,
    n_bad_width
FROM files JOIN counts USING (file_name)
