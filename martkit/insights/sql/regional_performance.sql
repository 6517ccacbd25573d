-- uses: fct_orders
SELECT
    customer_region,
    count() AS order_count,
    sum(total_order_value::DECIMAL(18, 2))::DOUBLE AS revenue,
    avg(days_to_delivery) AS avg_days_to_delivery,
    100 * avg(delivered_on_time::INT) AS on_time_pct
FROM fct_orders
GROUP BY ALL
