-- The last delivered load of raw_customers.
-- uses: bronze_records
SELECT
    v[1] AS customer_id,
    v[2] AS customer_unique_id,
    v[3] AS customer_zip_code_prefix,
    v[4] AS customer_city,
    v[5] AS customer_state
FROM bronze_records
WHERE table_name = 'raw_customers' AND is_latest
