-- The nonzero cells of the design matrix without the columns that are at least 75% null.
WITH quotes AS (
    SELECT -row_no AS id, * EXCLUDE (row_no, cost) FROM train_set
    UNION ALL BY NAME
    SELECT * FROM test_set
),
tubes AS (
    SELECT tube.*, a.forming AS forming_a, x.forming AS forming_x
    FROM tube
    LEFT JOIN tube_end_form AS a ON a.end_form_id = end_a
    LEFT JOIN tube_end_form AS x ON x.end_form_id = end_x
),
joined AS (
    SELECT *
    FROM quotes
    LEFT JOIN tubes USING (tube_assembly_id)
    LEFT JOIN bill_of_materials USING (tube_assembly_id)
    LEFT JOIN specs USING (tube_assembly_id)
),
texts AS (
    SELECT id, name, coalesce(given, ' ') AS level
    FROM joined UNPIVOT INCLUDE NULLS (
        given FOR name IN (COLUMNS('^(supplier|bracket_|material_|end_|forming_|component_|spec)'))
    )
    QUALIFY 4 * count(given) OVER (PARTITION BY name) > count(*) OVER (PARTITION BY name)
),
numbers AS (
    SELECT id, name, coalesce(given, 0) AS value
    FROM (
        SELECT
            id,
            COLUMNS('^(annual_usage|.*quantity.*|num_.*|other)$')::DOUBLE,
            COLUMNS('^(diameter|wall|length|bend_radius)$')
        FROM joined
    ) UNPIVOT INCLUDE NULLS (given FOR name IN (COLUMNS(* EXCLUDE (id))))
    QUALIFY 4 * count(given) OVER (PARTITION BY name) > count(*) OVER (PARTITION BY name)
),
sizes AS (
    SELECT
        id,
        max(if(name = 'wall', value, NULL)) AS wall,
        coalesce(max(if(name = 'diameter', value, NULL)), 0) AS diameter,
        max(if(name = 'length', value, NULL)) AS length
    FROM numbers
    GROUP BY id
),
derived AS (
    SELECT
        id,
        1::BIGINT AS intercept,
        year(quote_date) AS year,
        quarter(quote_date) AS quarter,
        month(quote_date) AS month,
        day(quote_date) AS day,
        dayofyear(quote_date) AS dayofyear,
        isodow(quote_date) - 1 AS dayofweek,
        (dayofyear(quote_date) - 1) // 7 + 1 AS week
    FROM quotes
),
cells AS (
    SELECT id, name AS feature, value FROM numbers
    UNION ALL
    SELECT id, name, value FROM derived UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT id, 'volume', (4 * wall * diameter - 4 * wall ** 2) * length FROM sizes
    UNION ALL
    SELECT id, name || '_' || level, 1 FROM texts
    QUALIFY level > min(level) OVER (PARTITION BY name)
)
SELECT * FROM cells WHERE value <> 0
