-- uses: stg_orders
SELECT
    days_late,
    count() AS review_count,
    avg(review_score) AS avg_rating,
    avg((review_score <= 2)::INT) AS negative_share
FROM stg_orders JOIN raw_reviews USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
