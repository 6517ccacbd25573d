-- uses: source_cells
SELECT
    table_name,
    column_name,
    min(length(value)) AS min_length,
    max(length(value)) AS max_length,
    count() FILTER (value = '') AS empty_strings
FROM source_cells
WHERE data_type = 'string'
GROUP BY ALL
