-- uses: source_cells
SELECT
    table_name,
    column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count() DESC, value) AS rank,
    value,
    count() AS row_count,
    count() / sum(count()) OVER (PARTITION BY table_name, column_name) AS share
FROM source_cells
WHERE data_type = 'string' AND value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY rank <= 10
