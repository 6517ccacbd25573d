-- DuckDB's edit distance counts bytes, so one edit is spelt out on characters.
WITH spellings AS (
    SELECT
        upper(state) AS state,
        city,
        trim(regexp_replace(strip_accents(lower(city)), '[\s\v]+', ' ', 'g'), ' ') AS folded_city,
        count() AS row_count
    FROM (
        SELECT customer_state, customer_city FROM raw_customers
        UNION ALL SELECT seller_state, seller_city FROM raw_sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM raw_geolocation
    ) mentions(state, city)
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
folded AS (
    SELECT
        state,
        folded_city AS name,
        sum(row_count) AS n,
        first(city ORDER BY row_count DESC, city) AS usual
    FROM spellings
    GROUP BY ALL
)
FROM spellings
JOIN (
    SELECT state, a.name AS folded_city, first(b.usual ORDER BY b.n DESC, b.name) AS standard_city
    FROM folded a JOIN folded b USING (state)
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND list_has_any(
            [substr(a.name, i + 1), substr(a.name, i + 2)],
            [substr(b.name, i + 1), substr(b.name, i + 2)]
        )
        FOR i IN range(length(a.name) + 1)
    ])
    GROUP BY ALL
) USING (state, folded_city)
