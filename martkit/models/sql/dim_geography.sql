WITH points AS (
    SELECT *, lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AS on_earth
    FROM raw_geolocation g(zip_code_prefix, lat, lng, city, state)
    WHERE zip_code_prefix IS NOT NULL
)
FROM (
    SELECT
        zip_code_prefix,
        count() AS row_count,
        count() FILTER (on_earth) AS point_count,
        median(lat) FILTER (on_earth) AS lat,
        median(lng) FILTER (on_earth) AS lng
    FROM points
    GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, city, state
    FROM (
        SELECT zip_code_prefix, upper(city) AS city, upper(state) AS state, count() AS n
        FROM points
        WHERE city IS NOT NULL AND state IS NOT NULL
        GROUP BY ALL
    )
    ORDER BY n DESC, state, city
) USING (zip_code_prefix)
