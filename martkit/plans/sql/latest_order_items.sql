-- The last delivered load of raw_order_items.
-- uses: bronze_records
SELECT
    v[1] AS order_id,
    try_cast(v[2] AS BIGINT) AS order_item_id,
    v[3] AS product_id,
    v[4] AS seller_id,
    v[5] AS shipping_limit_date,
    try_cast(v[6] AS DOUBLE) AS price,
    try_cast(v[7] AS DOUBLE) AS freight_value
FROM bronze_records
WHERE table_name = 'raw_order_items' AND is_latest
