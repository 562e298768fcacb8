-- Lifetime value per person for every customer state, highest first.
, state_clv AS (
    SELECT c.customer_state, count(DISTINCT c.customer_unique_id)::BIGINT AS customers,
        sum(p.payment_value)::DECIMAL(20, 2) AS revenue
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN fact_payments p ON o.order_id = p.order_id
    GROUP BY 1
)
SELECT customer_state, customers AS unique_customers,
    CASE WHEN customers > 0 THEN (sign(revenue * 100) * ((2 * abs(revenue * 100)::HUGEINT + customers) // (2 * customers)) / 100.0)::DECIMAL(20, 2) END AS avg_clv
FROM state_clv
ORDER BY avg_clv DESC NULLS LAST, customer_state ASC NULLS LAST
