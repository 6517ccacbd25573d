WITH steps AS (
    SELECT
        order_id,
        order_status,
        [*COLUMNS('_(timestamp|at|date)$')] AS texts,
        [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_cast(t AS TIMESTAMP) END FOR t IN texts
        ] AS times
    FROM raw_orders
    WHERE order_id IS NOT NULL
)
SELECT DISTINCT order_id, column_name, CASE
    WHEN texts[step] IS NOT NULL AND times[step] IS NULL THEN 'invalid_time'
    WHEN step <= 4 AND times[step] < list_max(times[:step]) THEN 'out_of_order'
    WHEN step = 4 AND texts[step] IS NULL AND lower(order_status) = 'delivered' THEN 'missing'
END AS fault
FROM steps, (VALUES
    (1, 'order_purchase_timestamp'),
    (2, 'order_approved_at'),
    (3, 'order_delivered_carrier_date'),
    (4, 'order_delivered_customer_date'),
    (5, 'order_estimated_delivery_date')
) named(step, column_name)
WHERE fault IS NOT NULL
