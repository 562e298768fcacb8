-- Average and extremes of delivery days per customer state.
SELECT c.customer_state, count(*)::BIGINT AS delivered_orders, avg(o.delivery_days)::DOUBLE AS avg_delivery_days,
    min(o.delivery_days) AS min_delivery_days, max(o.delivery_days) AS max_delivery_days
FROM fact_orders o JOIN dim_customers c USING (customer_id)
WHERE o.delivery_days IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS LAST
