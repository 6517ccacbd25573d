-- uses: dim_sellers
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, seller_id) AS rank,
    s.*
FROM (SELECT DISTINCT seller_id, total_revenue, avg_seller_rating, total_orders FROM dim_sellers) s,
    LATERAL (VALUES ('revenue', total_revenue), ('rating', avg_seller_rating)) m(ranking, measure)
WHERE measure IS NOT NULL
QUALIFY rank <= 20
