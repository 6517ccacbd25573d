-- Each located zip prefix as a unit vector.
-- uses: dim_geography
SELECT
    zip_code_prefix,
    [
        cos(radians(lat)) * cos(radians(lng)),
        cos(radians(lat)) * sin(radians(lng)),
        sin(radians(lat))
    ] AS vector
FROM dim_geography
WHERE lat IS NOT NULL
