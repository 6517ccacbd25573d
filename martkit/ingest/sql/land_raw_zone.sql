-- uses: parsed_files
SELECT
    load_date,
    table_name,
    if(load_day IS NULL, 'rejected', 'uploaded') AS status,
    table_name || strftime(load_day, '/year=%Y/month=%m/day=%d') AS folder,
    count() AS file_count,
    sum(bytes) / 1048576 AS size_mb
FROM parsed_files
GROUP BY ALL
