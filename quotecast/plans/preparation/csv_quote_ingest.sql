-- Every line of the quote files with its status and, if it is sound, its values.
WITH lines AS (
    SELECT DISTINCT
        file_name,
        line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM csv_inbox
    WHERE file_name SIMILAR TO '(train|test)_set.*' AND line_text <> ''
),
records AS (
    SELECT
        file_name,
        lines.line_no,
        CASE WHEN len(lines.fields) = len(header.fields) THEN
            map(header.fields, [nullif(nullif(field, ''), 'NA') FOR field IN lines.fields])
        END AS cell
    FROM lines JOIN lines AS header USING (file_name)
    WHERE header.line_no = 1 AND lines.line_no > 1
),
judged AS (
    SELECT
        *,
        CASE
            WHEN cell IS NULL THEN 'bad_width'
            WHEN cell['quote_date'] IS DISTINCT FROM
                strftime(try_cast(cell['quote_date'] AS DATE), '%Y-%m-%d') THEN 'bad_date'
            WHEN list_bool_or([
                text NOT SIMILAR TO '[+-]?\d+' OR try_cast(text AS BIGINT) IS NULL
                FOR text IN [
                    cell['id'], cell['annual_usage'], cell['min_order_quantity'], cell['quantity']
                ]
                IF text IS NOT NULL
            ]) THEN 'bad_number'
            WHEN cell['cost'] NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                THEN 'bad_number'
            WHEN cell['tube_assembly_id'] IS NULL THEN 'no_key'
            WHEN starts_with(file_name, 'test_set') AND cell['id'] IS NULL THEN 'no_key'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN cell END AS sound
    FROM records
)
SELECT
    file_name,
    line_no,
    status,
    sound['id']::BIGINT AS id,
    sound['tube_assembly_id'] AS tube_assembly_id,
    sound['supplier'] AS supplier,
    sound['quote_date']::DATE AS quote_date,
    sound['annual_usage']::BIGINT AS annual_usage,
    sound['min_order_quantity']::BIGINT AS min_order_quantity,
    sound['bracket_pricing'] AS bracket_pricing,
    sound['quantity']::BIGINT AS quantity,
    sound['cost']::DOUBLE AS cost
FROM judged
