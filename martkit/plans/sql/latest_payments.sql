-- The last delivered load of raw_payments.
-- uses: bronze_records
SELECT
    v[1] AS order_id,
    try_cast(v[2] AS BIGINT) AS payment_sequential,
    v[3] AS payment_type,
    try_cast(v[4] AS BIGINT) AS payment_installments,
    try_cast(v[5] AS DOUBLE) AS payment_value
FROM bronze_records
WHERE table_name = 'raw_payments' AND is_latest
