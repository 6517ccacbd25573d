-- uses: changed_sellers, dim_sellers
SELECT
    *,
    seller_id IN (SELECT seller_id FROM (FROM changed_sellers EXCEPT FROM dim_sellers))
        AS was_updated
FROM changed_sellers
