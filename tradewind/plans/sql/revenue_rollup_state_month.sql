-- Paid revenue by state and month, state subtotals and a grand total.
, j AS (
    SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, p.payment_value
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN fact_payments p ON o.order_id = p.order_id
)
SELECT customer_state, purchase_month, 0 AS level, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS revenue, count(*)::BIGINT AS payments
FROM j GROUP BY 1, 2
UNION ALL
SELECT customer_state, NULL, 1, coalesce(sum(payment_value), 0)::DECIMAL(20, 2), count(*)::BIGINT FROM j GROUP BY 1
UNION ALL
SELECT NULL, NULL, 2, coalesce(sum(payment_value), 0)::DECIMAL(20, 2), count(*)::BIGINT FROM j
