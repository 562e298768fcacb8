-- Share of delivered orders that arrived late, per customer state.
SELECT c.customer_state, count(*)::BIGINT AS delivered_orders,
    count(*) FILTER (WHERE o.is_late = 1)::BIGINT AS late_orders,
    ((20000 * count(*) FILTER (WHERE o.is_late = 1) + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(5, 2) AS late_rate
FROM fact_orders o JOIN dim_customers c USING (customer_id)
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS LAST
