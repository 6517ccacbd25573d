-- uses: stg_order_items, stg_payments
SELECT
    order_id,
    due::DOUBLE AS amount_due,
    paid::DOUBLE AS amount_paid,
    (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
    CASE
        WHEN paid IS NULL THEN 'no_payment'
        WHEN due IS NULL THEN 'no_items'
        WHEN paid - due > 0.01 THEN 'overpaid'
        WHEN due - paid > 0.01 THEN 'underpaid'
    END AS finding
FROM (
    SELECT order_id, sum(total_item_cost::DECIMAL(18, 2)) AS due
    FROM stg_order_items
    WHERE price IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(payment_value::DECIMAL(18, 2)) AS paid FROM stg_payments GROUP BY ALL
) USING (order_id)
WHERE finding IS NOT NULL
