-- The last delivered load of raw_products.
-- uses: bronze_records
SELECT
    v[1] AS product_id,
    v[2] AS product_category_name,
    try_cast(v[3] AS BIGINT) AS product_name_lenght,
    try_cast(v[4] AS BIGINT) AS product_description_lenght,
    try_cast(v[5] AS BIGINT) AS product_photos_qty,
    try_cast(v[6] AS BIGINT) AS product_weight_g,
    try_cast(v[7] AS BIGINT) AS product_length_cm,
    try_cast(v[8] AS BIGINT) AS product_height_cm,
    try_cast(v[9] AS BIGINT) AS product_width_cm
FROM bronze_records
WHERE table_name = 'raw_products' AND is_latest
