-- uses: stg_orders, stg_customers, stg_payments
SELECT
    o.order_id,
    o.customer_id,
    c.* EXCLUDE (customer_id, customer_zip_code_prefix),
    o.* EXCLUDE (order_id, customer_id),
    paid.* EXCLUDE (order_id),
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days_to_delivery
FROM stg_orders o
LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
LEFT JOIN (
    SELECT
        order_id,
        sum(payment_value::DECIMAL(18, 2))::DOUBLE AS total_payment,
        count(DISTINCT payment_type) AS payment_method_count,
        max(payment_installments) FILTER (payment_installments > 1) AS max_installments
    FROM stg_payments
    GROUP BY ALL
) paid ON paid.order_id = o.order_id
