-- uses: source_cells
SELECT
    table_name,
    column_name,
    position,
    data_type,
    count(value) AS non_null_count,
    count(whole_row) - count(value) AS null_count,
    (200 * 100 * null_count + count(whole_row))
        // nullif(2 * count(whole_row), 0) / 100 AS null_pct,
    count(DISTINCT value) AS distinct_count
FROM source_cells
GROUP BY table_name, column_name, position, data_type
