-- Payments, orders, value and installments per payment type.
, g AS (
    SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
        coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS total_value,
        avg(payment_installments)::DOUBLE AS avg_installments, max(payment_installments) AS max_installments
    FROM fact_payments GROUP BY 1
)
SELECT payment_type, payments, orders, total_value,
    CASE WHEN sum(total_value) OVER () > 0 THEN
        ((20000 * (total_value * 100)::HUGEINT + (sum(total_value) OVER () * 100)::HUGEINT) // (2 * (sum(total_value) OVER () * 100)::HUGEINT) / 100.0)::DECIMAL(5, 2)
    END AS value_share,
    avg_installments, max_installments
FROM g ORDER BY total_value DESC, payment_type NULLS LAST
