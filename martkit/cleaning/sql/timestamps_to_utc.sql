-- uses: timed_orders
SELECT order_id, customer_id, order_status, COLUMNS('_(timestamp|at|date)$') + INTERVAL 3 HOUR
FROM timed_orders
