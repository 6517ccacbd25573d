WITH RECURSIVE holdings AS (
    SELECT 'account' AS kind, customer_id AS thing, customer_unique_id AS person FROM raw_customers
    UNION
    SELECT 'review', review_id, customer_unique_id
    FROM raw_reviews JOIN raw_orders USING (order_id) JOIN raw_customers USING (customer_id)
),
links AS (
    SELECT DISTINCT a.person AS here, b.person AS there
    FROM holdings a JOIN holdings b USING (kind, thing)
    WHERE a.person <> b.person
),
reachable(person, other) AS (
    SELECT person, person FROM holdings WHERE person IS NOT NULL
    UNION
    SELECT person, there FROM reachable JOIN links ON here = other
)
SELECT person AS customer_unique_id, min(other) AS identity_id, count() AS group_size
FROM reachable
GROUP BY ALL
