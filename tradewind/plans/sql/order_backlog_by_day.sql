-- Every order against every day: its stage is the last milestone passed before the day's end.
, tracked AS (
    SELECT * FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM tracked
),
stages AS (
    SELECT day, CASE
            WHEN order_delivered_customer_date < day + INTERVAL 1 DAY THEN 'delivered'
            WHEN order_delivered_carrier_date < day + INTERVAL 1 DAY THEN 'sent'
            WHEN order_approved_at < day + INTERVAL 1 DAY THEN 'approved'
            ELSE 'bought' END AS stage
    FROM days JOIN tracked ON order_purchase_timestamp < day + INTERVAL 1 DAY
)
SELECT day, count(*) FILTER (stage = 'bought') AS awaiting_approval,
    count(*) FILTER (stage = 'approved') AS awaiting_handover, count(*) FILTER (stage = 'sent') AS in_transit,
    count(*) FILTER (stage != 'delivered') AS open_orders
FROM stages GROUP BY day
