-- uses: stg_orders
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    stage,
    count() AS order_count,
    avg(epoch(span) / 3600) AS mean_hours,
    quantile_cont(epoch(span) / 3600, 0.5) AS median_hours,
    quantile_cont(epoch(span) / 3600, 0.9) AS p90_hours
FROM stg_orders, LATERAL (VALUES
    ('approval', order_approved_at - order_purchase_timestamp),
    ('handling', order_delivered_carrier_date - order_approved_at),
    ('transit', order_delivered_customer_date - order_delivered_carrier_date),
    ('total', order_delivered_customer_date - order_purchase_timestamp)
) stages(stage, span)
WHERE order_purchase_timestamp IS NOT NULL AND epoch(span) >= 0
GROUP BY ALL
