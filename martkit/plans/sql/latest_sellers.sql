-- The last delivered load of raw_sellers.
-- uses: bronze_records
SELECT
    v[1] AS seller_id,
    v[2] AS seller_zip_code_prefix,
    v[3] AS seller_city,
    v[4] AS seller_state
FROM bronze_records
WHERE table_name = 'raw_sellers' AND is_latest
