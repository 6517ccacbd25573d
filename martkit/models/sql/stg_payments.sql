SELECT
    p.* REPLACE (lower(payment_type) AS payment_type),
    coalesce(term, 'Long-term') AS payment_term_category
FROM raw_payments p
LEFT JOIN (VALUES ('Immediate', 1, 1), ('Short-term', 2, 3), ('Medium-term', 4, 6))
    terms(term, fewest, most) ON payment_installments BETWEEN fewest AND most
WHERE order_id IS NOT NULL AND payment_value > 0 AND NOT isnan(payment_value)
