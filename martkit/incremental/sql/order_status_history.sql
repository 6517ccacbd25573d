WITH starts AS (
    SELECT order_id, changed_at, change_id, upper(order_status) AS status
    FROM (SELECT DISTINCT * FROM order_changes WHERE order_id IS NOT NULL)
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT
    order_id,
    row_number() OVER w AS version,
    status AS order_status,
    changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
