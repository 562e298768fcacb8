-- Items per (seller state, customer state) pair; same_state when both are
-- equal and known.
, per_pair AS (
    SELECT s.seller_state, c.customer_state, count(*)::BIGINT AS items
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN dim_sellers s ON i.seller_id = s.seller_id
    GROUP BY 1, 2
)
SELECT seller_state, customer_state, items, coalesce(seller_state = customer_state, false) AS same_state
FROM per_pair
ORDER BY items DESC, seller_state, customer_state
