-- Items handed to the carrier after the shipping limit, per seller, with the
-- rate rounded to cents with halves away from zero.
, per_seller AS (
    SELECT i.seller_id, count(*)::BIGINT AS items,
        count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)::BIGINT AS breached_items
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
    GROUP BY 1
)
SELECT seller_id, items, breached_items,
    ((20000 * breached_items + items) // (2 * items) / 100.0)::DECIMAL(5, 2) AS breach_rate
FROM per_seller
ORDER BY seller_id
