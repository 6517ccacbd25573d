-- uses: stg_payments, stg_orders
SELECT
    payment_type,
    count(DISTINCT order_id) AS order_count,
    order_count - count(DISTINCT order_id) FILTER (order_status IN ('CANCELED', 'UNAVAILABLE'))
        AS successful_orders,
    successful_orders / order_count AS success_rate
FROM stg_payments JOIN stg_orders USING (order_id)
GROUP BY payment_type
