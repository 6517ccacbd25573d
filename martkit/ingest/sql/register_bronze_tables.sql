-- uses: parsed_cells
SELECT
    table_name,
    load_day AS load_date,
    column_name,
    data_type,
    count() AS row_count,
    count(size) AS non_null_count,
    coalesce(sum(size), 0) AS control_total
FROM (SELECT *, if(data_type = 'string', length(text), number) AS size FROM parsed_cells)
WHERE load_day IS NOT NULL
GROUP BY ALL
