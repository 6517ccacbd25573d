-- uses: source_cells
WITH formats AS (
    SELECT
        table_name,
        column_name,
        row_number() OVER (PARTITION BY table_name, column_name ORDER BY count() DESC, shape) AS n,
        shape,
        count() AS uses
    FROM (
        SELECT *, (value)
            .regexp_replace('[\pL\pM]', 'a', 'g')
            .regexp_replace('[a0-9]*(a[0-9]|[0-9]a)[a0-9]*', 'x', 'g')
            .regexp_replace('[0-9]', '9', 'g')
            .regexp_replace('a[a ]*a', 'a', 'g') AS shape
        FROM source_cells
        WHERE data_type = 'string' AND value IS NOT NULL
    )
    GROUP BY table_name, column_name, shape
)
SELECT
    table_name,
    column_name,
    least(n, 6) AS rank,
    if(n <= 5, shape, NULL) AS format,
    sum(uses)::BIGINT AS row_count,
    count() AS format_count
FROM formats
GROUP BY ALL
