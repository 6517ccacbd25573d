-- uses: state_regions
SELECT
    c.* REPLACE (upper(customer_city) AS customer_city, upper(customer_state) AS customer_state),
    coalesce(r.region, 'Unknown') AS region
FROM raw_customers c
LEFT JOIN state_regions r ON r.state = c.customer_state
WHERE customer_id IS NOT NULL
