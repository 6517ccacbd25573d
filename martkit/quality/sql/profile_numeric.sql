-- uses: source_cells
SELECT
    table_name,
    column_name,
    count(number) AS value_count,
    avg(number) AS mean,
    median(number) AS median,
    min(number) AS min_value,
    max(number) AS max_value,
    stddev_samp(number) AS std
FROM source_cells
WHERE data_type <> 'string'
GROUP BY ALL
