-- Each sold item with the latest sale of its product at an earlier time.
, sold AS (
    SELECT i.order_id, order_item_id, product_id, price, order_purchase_timestamp AS bought
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
    WHERE order_purchase_timestamp IS NOT NULL
),
-- The last sale at each instant, ties by order and item.
latest AS (
    SELECT product_id, bought, order_id, price FROM sold
    QUALIFY row_number() OVER (PARTITION BY product_id, bought ORDER BY order_id DESC, order_item_id DESC) = 1
)
SELECT s.order_id, order_item_id, s.product_id, s.price, l.order_id AS previous_order_id,
    l.price AS previous_price, (s.price - l.price)::DECIMAL(10, 2) AS price_change
FROM sold s ASOF LEFT JOIN latest l ON s.product_id = l.product_id AND s.bought > l.bought
