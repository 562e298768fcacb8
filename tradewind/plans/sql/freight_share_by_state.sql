-- Freight relative to item price per customer state, as a percentage
-- rounded to cents with halves away from zero (exact integer arithmetic).
, per_state AS (
    SELECT c.customer_state, count(*)::BIGINT AS items,
        sum(i.price)::DECIMAL(20, 2) AS price_total,
        sum(i.freight_value)::DECIMAL(20, 2) AS freight_total
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    JOIN dim_customers c ON o.customer_id = c.customer_id
    GROUP BY 1
),
cents AS (
    SELECT *, (freight_total * 100)::HUGEINT AS f_c, (price_total * 100)::HUGEINT AS p_c FROM per_state
)
SELECT customer_state, items, price_total, freight_total,
    CASE WHEN p_c <> 0 THEN (sign(f_c) * sign(p_c)
        * ((2 * abs(f_c) * 10000 + abs(p_c)) // (2 * abs(p_c))) / 100.0)::DECIMAL(20, 2) END AS freight_ratio
FROM cents
ORDER BY customer_state
