-- uses: stg_payments, stg_orders
WITH installments AS (
    SELECT
        *,
        n <= date_diff('month', first_month, DATE '9999-12-01') + 1 AS fits,
        unnest(range(if(fits, n, 1))) AS step
    FROM (
        SELECT
            *,
            (payment_value * 100)::BIGINT AS cents,
            greatest(payment_installments, 1) AS n
        FROM stg_payments
    )
    JOIN (
        SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS first_month
        FROM stg_orders
        GROUP BY ALL
        HAVING count() FILTER (order_status IN ('CANCELED', 'UNAVAILABLE')) = 0
    ) USING (order_id)
    WHERE first_month IS NOT NULL
)
SELECT
    (first_month + to_months(step))::DATE AS month,
    payment_type,
    sum(if(step = 0, cents, 0)) / 100 AS billed,
    sum(if(fits, cents // n + if(step = 0, cents % n, 0), 0)) / 100 AS due,
    sum(if(fits, 0, cents)) / 100 AS unscheduled,
    sum(if(fits, cents // n * (n - 1 - step), cents)) / 100 AS outstanding
FROM installments
GROUP BY ALL
