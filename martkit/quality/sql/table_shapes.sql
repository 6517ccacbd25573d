-- Each source table's size and repeated rows.
-- uses: source_cells
SELECT
    table_name,
    count(whole_row) FILTER (position = 1) AS row_count,
    max(position) AS column_count,
    coalesce(sum(if(data_type = 'string', strlen(value), 8)) FILTER (whole_row IS NOT NULL), 0)
        / 1048576 AS size_mb,
    row_count - count(DISTINCT whole_row) AS duplicate_rows,
    (200 * 100 * duplicate_rows + row_count)
        // nullif(2 * row_count, 0) / 100 AS duplicate_pct
FROM source_cells
GROUP BY table_name
