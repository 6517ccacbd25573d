-- uses: stg_orders, stg_reviews
SELECT
    order_id,
    customer_id,
    review_id,
    review_score,
    order_delivered_customer_date AS delivered_at,
    review_creation_date AS reviewed_at,
    reviewed_at::DATE - delivered_at::DATE AS delay_days
FROM stg_orders JOIN stg_reviews USING (order_id)
WHERE review_score IN (1, 2) AND delay_days BETWEEN 0 AND 30
