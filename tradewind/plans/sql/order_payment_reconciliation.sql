-- Orders whose payments differ from the price and freight of their items.
, billed AS (
    SELECT order_id, count(*) AS items, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed_value
    FROM fact_order_items WHERE order_id IS NOT NULL GROUP BY 1
),
paid AS (
    SELECT order_id, count(*) AS payments, coalesce(sum(payment_value), 0) AS paid_value
    FROM fact_payments WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, o.order_status, coalesce(items, 0)::BIGINT AS items, coalesce(payments, 0)::BIGINT AS payments,
    coalesce(billed_value, 0)::DECIMAL(20, 2) AS billed_value, coalesce(paid_value, 0)::DECIMAL(20, 2) AS paid_value,
    (coalesce(paid_value, 0) - coalesce(billed_value, 0))::DECIMAL(20, 2) AS difference
FROM billed FULL JOIN paid USING (order_id) LEFT JOIN fact_orders o USING (order_id)
WHERE coalesce(paid_value, 0) <> coalesce(billed_value, 0)
