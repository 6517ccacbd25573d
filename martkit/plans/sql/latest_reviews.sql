-- The last delivered load of raw_reviews.
-- uses: bronze_records
SELECT
    v[1] AS review_id,
    v[2] AS order_id,
    try_cast(v[3] AS BIGINT) AS review_score,
    v[4] AS review_comment_title,
    v[5] AS review_comment_message,
    v[6] AS review_creation_date,
    v[7] AS review_answer_timestamp
FROM bronze_records
WHERE table_name = 'raw_reviews' AND is_latest
