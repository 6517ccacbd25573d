-- uses: int_orders_enhanced
WITH taken AS (
    SELECT
        customer_state,
        order_purchase_timestamp::DATE AS opened,
        order_estimated_delivery_date::DATE AS promised,
        least(order_delivered_customer_date::DATE - 1, max(opened) OVER ()) AS last_open
    FROM int_orders_enhanced
    WHERE opened IS NOT NULL AND coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
)
SELECT
    customer_state, day, count() AS open_orders, count() FILTER (promised < day) AS overdue_orders
FROM (SELECT *, unnest(generate_series(opened, last_open, INTERVAL 1 DAY))::DATE AS day FROM taken)
GROUP BY ALL
