-- The last delivered load of raw_orders.
-- uses: bronze_records
SELECT
    v[1] AS order_id,
    v[2] AS customer_id,
    v[3] AS order_status,
    v[4] AS order_purchase_timestamp,
    v[5] AS order_approved_at,
    v[6] AS order_delivered_carrier_date,
    v[7] AS order_delivered_customer_date,
    v[8] AS order_estimated_delivery_date
FROM bronze_records
WHERE table_name = 'raw_orders' AND is_latest
