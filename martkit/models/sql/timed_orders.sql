-- Every raw order with its times parsed.
SELECT
    order_id,
    customer_id,
    order_status,
    CASE WHEN regexp_full_match(
        COLUMNS('_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
    ) THEN try_cast(COLUMNS('_(timestamp|at|date)$') AS TIMESTAMP) END
FROM raw_orders
