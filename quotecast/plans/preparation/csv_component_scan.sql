-- Id, type and weight from every well-formed line of the component files.
WITH lines AS (
    SELECT DISTINCT
        file_name,
        line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM csv_inbox
    WHERE file_name SIMILAR TO 'comp_.+-\d+\.csv' AND line_text <> ''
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
)
SELECT
    file_name,
    line_no,
    regexp_extract(file_name, 'comp_(.+)-\d+\.csv', 1) AS family,
    cell['component_id'] AS component_id,
    if(map_contains(cell, 'component_type_id'), cell['component_type_id'], 'CPT-9999')
        AS component_type_id,
    CASE
        WHEN cell['weight'] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            THEN cell['weight']::DOUBLE
    END AS weight
FROM records
WHERE cell IS NOT NULL
