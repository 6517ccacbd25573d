WITH deadlines AS (
    SELECT
        order_id,
        min(
            CASE WHEN regexp_full_match(promise, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_cast(promise AS TIMESTAMP) END
        ) AS due_at,
        min(changed_at) FILTER (lower(order_status) IN ('delivered', 'canceled', 'unavailable'))
            AS closed_at,
        (SELECT max(changed_at) FROM order_changes) AS clock
    FROM (SELECT *, order_estimated_delivery_date AS promise FROM order_changes)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT * EXCLUDE (clock), epoch(coalesce(closed_at, clock) - due_at) / 3600 AS overdue_hours
FROM deadlines
WHERE due_at < clock AND (closed_at IS NULL OR closed_at > due_at)
