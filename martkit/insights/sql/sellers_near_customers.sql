-- uses: stg_customers, stg_sellers, zip_vectors
WITH distances AS (
    SELECT
        area.* EXCLUDE (vector),
        seller_id,
        2 * 6371 * asin(list_distance(area.vector, shop.vector) / 2) AS km
    FROM (
        SELECT zip_code_prefix, vector, count(DISTINCT customer_id) AS customer_count
        FROM stg_customers JOIN zip_vectors ON zip_code_prefix = customer_zip_code_prefix
        GROUP BY ALL
    ) area
    LEFT JOIN (
        FROM stg_sellers JOIN zip_vectors ON zip_code_prefix = seller_zip_code_prefix
    ) shop ON true
)
SELECT
    zip_code_prefix,
    customer_count,
    count(DISTINCT seller_id) FILTER (km <= 50) AS sellers_within_50km,
    arg_min(seller_id, (km, seller_id)) AS nearest_seller_id,
    min(km) AS nearest_km
FROM distances
GROUP BY ALL
