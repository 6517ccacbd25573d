-- uses: parsed_files, declared_columns
SELECT
    file_id,
    load_date,
    table_name,
    CASE
        WHEN declared IS NULL THEN 'unknown_table'
        WHEN header IS NULL THEN 'no_header'
        WHEN header = declared THEN 'ok'
        WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
        ELSE 'changed'
    END AS status,
    if(header IS NULL, NULL, array_to_string([c FOR c IN declared IF c NOT IN header], ','))
        AS missing_columns,
    if(declared IS NULL, NULL, array_to_string([c FOR c IN header IF c NOT IN declared], ','))
        AS extra_columns
FROM (SELECT *, records[1] AS header FROM parsed_files)
LEFT JOIN (
    SELECT table_name, list(column_name ORDER BY position) AS declared
    FROM declared_columns
    GROUP BY ALL
) USING (table_name)
