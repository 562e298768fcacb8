-- Per seller: distinct delivered orders holding its items, and the share late.
, seller_orders AS (
    SELECT DISTINCT i.seller_id, o.order_id, o.is_late
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    WHERE o.order_delivered_customer_date IS NOT NULL
),
per_seller AS (
    SELECT seller_id, count(*)::BIGINT AS delivered_orders,
        count(*) FILTER (WHERE is_late = 1)::BIGINT AS late_orders
    FROM seller_orders GROUP BY 1
)
SELECT seller_id, delivered_orders, late_orders,
    ((20000 * late_orders + delivered_orders) // (2 * delivered_orders) / 100.0)::DECIMAL(5, 2) AS late_rate
FROM per_seller
ORDER BY seller_id
