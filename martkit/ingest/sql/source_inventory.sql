-- uses: parsed_files, declared_columns
SELECT
    load_day AS load_date,
    table_name,
    CASE WHEN files IS NULL THEN 'missing' WHEN faulty THEN 'error' ELSE 'ok' END AS status,
    coalesce(files, 0) AS file_count,
    if(faulty, NULL, coalesce(records, 0))::BIGINT AS row_count,
    if(faulty, NULL, coalesce(width, 0)) AS column_count,
    if(faulty, NULL, coalesce(bytes, 0)) / 1048576 AS size_mb,
    count(files) OVER (PARTITION BY load_day) = 9 AS complete
FROM (SELECT DISTINCT load_day FROM parsed_files WHERE load_day IS NOT NULL)
CROSS JOIN (SELECT DISTINCT table_name FROM declared_columns)
LEFT JOIN (
    SELECT
        load_day,
        table_name,
        count() AS files,
        bool_or(
            broken OR len(records) = 0 OR list_max([len(r) FOR r IN records]) > len(records[1])
        ) AS faulty,
        max(len(records[1])) AS width,
        sum(len(records) - 1) AS records,
        sum(bytes) AS bytes
    FROM parsed_files
    GROUP BY load_day, table_name
) USING (load_day, table_name)
