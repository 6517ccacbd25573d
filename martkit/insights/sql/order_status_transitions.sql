-- uses: order_status_history
SELECT
    order_status AS from_status,
    to_status,
    count() AS transitions,
    avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT
        *,
        lead(order_status) OVER (PARTITION BY order_id ORDER BY version) AS to_status,
        epoch(valid_to - valid_from) / 3600 AS hours
    FROM order_status_history
)
WHERE NOT is_current
GROUP BY ALL
