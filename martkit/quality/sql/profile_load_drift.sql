-- uses: parsed_cells
WITH loads AS (
    SELECT
        *,
        lag(load_date) OVER w AS previous_load_date,
        lag(row_count) OVER w AS previous_row_count,
        lag(null_pct) OVER w AS previous_null_pct
    FROM (
        SELECT
            table_name,
            column_name,
            load_day AS load_date,
            count(file_id) AS row_count,
            (200 * 100 * (row_count - count(text)) + row_count)
                // nullif(2 * row_count, 0) / 100 AS null_pct
        FROM (
            SELECT DISTINCT d.table_name, column_name, load_day
            FROM declared_columns d, parsed_files
            WHERE load_day IS NOT NULL
        )
        LEFT JOIN parsed_cells USING (table_name, column_name, load_day)
        GROUP BY table_name, column_name, load_day
    )
    WINDOW w AS (PARTITION BY table_name, column_name ORDER BY load_date)
    QUALIFY previous_load_date IS NOT NULL
),
shifts AS (
    SELECT
        l.*, text, sum(if(load_day = l.load_date, 1 / row_count, -1 / previous_row_count)) AS shift
    FROM loads l JOIN parsed_cells USING (table_name, column_name)
    WHERE load_day IN (l.load_date, previous_load_date)
    GROUP BY ALL
)
SELECT *, distance > 0.2 AS drifted
FROM (
    SELECT * EXCLUDE (text, shift), round(sum(abs(shift)) / 2, 9) AS distance
    FROM shifts
    WHERE row_count > 0 AND previous_row_count > 0
    GROUP BY ALL
    UNION ALL
    SELECT *, sign(row_count + previous_row_count)
    FROM loads
    WHERE row_count * previous_row_count = 0
)
