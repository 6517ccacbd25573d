-- uses: stg_reviews, stg_orders
SELECT *, review_date - delivery_date AS delay_days, coalesce(delay_days > 30, false) AS is_delayed
FROM (
    SELECT
        review_id,
        order_id,
        review_score,
        review_creation_date::DATE AS review_date,
        (SELECT min(order_delivered_customer_date)::DATE FROM stg_orders o
         WHERE o.order_id = r.order_id) AS delivery_date
    FROM stg_reviews r
)
