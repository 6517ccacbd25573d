-- uses: stg_orders
WITH activity AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM stg_orders JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT person) AS active_people,
    cohort_size,
    count(DISTINCT person) / cohort_size AS retention
FROM activity
JOIN (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM activity GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
