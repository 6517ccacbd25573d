-- uses: profile_numeric
SELECT table_name, column_name, bin, coalesce(n, 0) AS value_count, min_value, max_value
FROM (SELECT *, unnest(range(20)) AS bin FROM profile_numeric WHERE value_count > 0)
LEFT JOIN (
    SELECT
        table_name,
        column_name,
        if(
            min_value = max_value,
            0,
            least(19, floor(20 * (number - min_value) / (max_value - min_value)))
        ) AS bin,
        count() AS n
    FROM source_cells JOIN profile_numeric USING (table_name, column_name)
    WHERE number IS NOT NULL
    GROUP BY ALL
) USING (table_name, column_name, bin)
