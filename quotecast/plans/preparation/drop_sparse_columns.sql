-- The cells of the slot columns that are at most three quarters null.
WITH cells AS (
    SELECT 'bill_of_materials' AS source, tube_assembly_id, column_name, text_value
    FROM bill_of_materials
    UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (COLUMNS('^component_id_')))
    UNION ALL BY NAME
    SELECT 'bill_of_materials' AS source, tube_assembly_id, column_name, number_value
    FROM bill_of_materials
    UNPIVOT INCLUDE NULLS (number_value FOR column_name IN (COLUMNS('^quantity_')))
    UNION ALL BY NAME
    SELECT 'specs' AS source, tube_assembly_id, column_name, text_value
    FROM specs
    UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (COLUMNS('^spec')))
)
SELECT *
FROM cells
WINDOW same_column AS (PARTITION BY source, column_name)
QUALIFY 4 * count_if(text_value IS NULL AND number_value IS NULL) OVER same_column
    <= 3 * count(*) OVER same_column
