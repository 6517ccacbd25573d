-- uses: stg_orders
SELECT
    strftime(day, '%Y%m%d')::BIGINT AS date_key,
    day::DATE AS full_date,
    year(day) AS year,
    month(day) AS month,
    dayofweek(day) + 1 AS day_of_week,
    isodow(day) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY
    )) AS day
    FROM stg_orders
)
