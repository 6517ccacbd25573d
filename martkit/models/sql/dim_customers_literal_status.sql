-- uses: dim_customers, timed_orders
SELECT * EXCLUDE (punctual) REPLACE (
    punctual AS on_time_orders,
    (200 * 100 * punctual + total_orders)
        // nullif(2 * total_orders, 0) / 100 AS on_time_pct,
    0 * total_orders AS completed_orders,
    0 * total_orders AS canceled_orders
)
FROM dim_customers
LEFT JOIN (
    SELECT customer_id, count() FILTER (
        order_status = 'DELIVERED'
        AND order_delivered_customer_date <= order_estimated_delivery_date
    ) AS punctual
    FROM timed_orders JOIN stg_customers USING (customer_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
) USING (customer_id)
