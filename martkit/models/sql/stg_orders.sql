-- uses: timed_orders
SELECT
    o.* REPLACE (upper(o.order_status) AS order_status),
    order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late,
    coalesce(
        upper(o.order_status) = 'DELIVERED'
        AND order_delivered_customer_date <= order_estimated_delivery_date,
        false
    ) AS delivered_on_time
FROM timed_orders o
WHERE order_id IS NOT NULL
