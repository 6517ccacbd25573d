-- uses: state_regions
SELECT
    s.* REPLACE (upper(seller_city) AS seller_city, upper(seller_state) AS seller_state),
    coalesce(r.region, 'Unknown') AS region
FROM raw_sellers s
LEFT JOIN state_regions r ON r.state = s.seller_state
WHERE seller_id IS NOT NULL
