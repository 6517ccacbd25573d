SELECT
    r.*,
    coalesce(label, 'Unknown') AS sentiment,
    review_answer_timestamp IS NOT NULL AS seller_responded,
    date_sub('day', review_creation_date, review_answer_timestamp) AS days_to_respond
FROM (
    SELECT
        * EXCLUDE (review_creation_date, review_answer_timestamp),
        CASE WHEN regexp_full_match(
            COLUMNS('_(date|timestamp)$'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
        ) THEN try_cast(COLUMNS('_(date|timestamp)$') AS TIMESTAMP) END
    FROM raw_reviews
    WHERE order_id IS NOT NULL AND review_score IS NOT NULL
) r
LEFT JOIN (VALUES
    (5, 'Very Positive'), (4, 'Positive'), (3, 'Neutral'), (2, 'Negative'), (1, 'Very Negative')
) labels(score, label) ON score = review_score
