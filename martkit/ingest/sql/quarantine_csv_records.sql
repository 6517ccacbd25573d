-- uses: parsed_cells
SELECT file_id, table_name, 0::BIGINT AS record_number, 'broken_file' AS fault
FROM parsed_files SEMI JOIN declared_columns USING (table_name)
WHERE broken
UNION ALL BY NAME
SELECT file_id, table_name, record_number, 'extra_fields' AS fault, field_count
FROM parsed_cells
GROUP BY ALL
HAVING field_count > max(position)
UNION ALL BY NAME (
    SELECT DISTINCT ON (file_id, record_number)
        file_id, table_name, record_number, 'bad_number' AS fault, field_count, column_name,
        text AS bad_value
    FROM (SELECT *, max(position) OVER (PARTITION BY table_name) AS width FROM parsed_cells)
    WHERE field_count <= width AND data_type <> 'string' AND text IS NOT NULL AND number IS NULL
    ORDER BY position
)
