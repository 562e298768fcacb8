-- Checkout funnel: all orders, approved orders, shipped orders.
SELECT funnel_stage, "count", conversion_rate FROM (
    SELECT 1 AS pos, 'Checkout (Total Orders)' AS funnel_stage, count(*)::BIGINT AS "count", 100.00::DECIMAL(5, 2) AS conversion_rate FROM fact_orders
    UNION ALL
    SELECT 2, 'Payment Approved', count(order_approved_at)::BIGINT,
        ((20000 * count(order_approved_at) + count(*)) // nullif(2 * count(*), 0) / 100.0)::DECIMAL(5, 2) FROM fact_orders
    UNION ALL
    SELECT 3, 'Order Shipped', count(order_delivered_carrier_date)::BIGINT,
        ((20000 * count(order_delivered_carrier_date) + count(*)) // nullif(2 * count(*), 0) / 100.0)::DECIMAL(5, 2) FROM fact_orders
) ORDER BY pos
