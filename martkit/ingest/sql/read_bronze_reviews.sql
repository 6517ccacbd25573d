-- uses: parsed_records
SELECT
    load_day AS load_date,
    f[1] AS review_id,
    f[2] AS order_id,
    try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS BIGINT) AS review_score,
    f[4] AS review_comment_title,
    f[5] AS review_comment_message,
    f[6] AS review_creation_date,
    f[7] AS review_answer_timestamp
FROM (SELECT *, [nullif(x, '') FOR x IN fields] AS f FROM parsed_records)
WHERE table_name = 'raw_reviews' AND load_day IS NOT NULL
