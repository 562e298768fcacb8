-- Recency, frequency and monetary scores 1..5 for every person with an order:
-- 1 + floor(5 * (people with a strictly worse value) / people).
, dated AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
order_paid AS (
    SELECT order_id, sum(payment_value) AS paid FROM fact_payments WHERE order_id IS NOT NULL GROUP BY 1
),
per_person AS (
    SELECT d.customer_unique_id, max(d.order_purchase_timestamp) AS last_purchase,
        count(DISTINCT d.order_id)::BIGINT AS orders,
        coalesce(sum(p.paid), 0)::DECIMAL(20, 2) AS monetary
    FROM dated d LEFT JOIN order_paid p ON d.order_id = p.order_id
    GROUP BY 1
),
measures AS (
    SELECT customer_unique_id, last_purchase,
        CAST(floor(date_diff('microsecond', last_purchase,
            (SELECT max(order_purchase_timestamp) FROM dated)) / 86400000000.0) AS INTEGER) AS recency_days,
        orders, monetary, count(*) OVER () AS people
    FROM per_person
)
SELECT customer_unique_id, last_purchase, recency_days, orders, monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // people)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // people)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // people)::INTEGER AS m_score
FROM measures
ORDER BY customer_unique_id
