-- Orders and paid revenue per purchase month.
, paid AS (SELECT order_id, sum(payment_value) AS paid FROM fact_payments WHERE order_id IS NOT NULL GROUP BY 1)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*)::BIGINT AS orders,
    coalesce(sum(p.paid), 0)::DECIMAL(20, 2) AS revenue
FROM fact_orders o LEFT JOIN paid p USING (order_id)
GROUP BY 1 ORDER BY 1 NULLS LAST
