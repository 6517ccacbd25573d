-- uses: stg_reviews
SELECT DISTINCT ON (order_id)
    * EXCLUDE (sentiment, seller_responded, days_to_respond),
    count() OVER (PARTITION BY order_id) - 1 AS rows_dropped
FROM stg_reviews
ORDER BY
    review_creation_date DESC NULLS LAST,
    review_answer_timestamp DESC NULLS LAST,
    review_id DESC NULLS LAST,
    review_score DESC,
    review_comment_title DESC NULLS LAST,
    review_comment_message DESC NULLS LAST
