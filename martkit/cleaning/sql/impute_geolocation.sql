SELECT
    zip AS geolocation_zip_code_prefix,
    coalesce(lat, avg(lat) FILTER (named) OVER town) AS geolocation_lat,
    coalesce(lng, avg(lng) FILTER (named) OVER town) AS geolocation_lng,
    city AS geolocation_city,
    state AS geolocation_state,
    lat IS DISTINCT FROM geolocation_lat OR lng IS DISTINCT FROM geolocation_lng AS imputed
FROM (
    SELECT
        * REPLACE (nullif(lat, 'nan') AS lat, nullif(lng, 'nan') AS lng),
        city IS NOT NULL AND state IS NOT NULL AS named
    FROM raw_geolocation g(zip, lat, lng, city, state)
)
WINDOW town AS (PARTITION BY state, city)
