-- Cancellation rate by promised wait: short (<= 10 days), medium (11-20), long.
SELECT expected_wait_bucket, total_orders, canceled_orders,
    CAST(rate AS VARCHAR) || '%' AS cancellation_rate
FROM (
    SELECT expected_wait_bucket, count(*)::BIGINT AS total_orders,
        count(*) FILTER (WHERE order_status = 'canceled')::BIGINT AS canceled_orders,
        ((20000 * count(*) FILTER (WHERE order_status = 'canceled') + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(20, 2) AS rate
    FROM (
        SELECT *, CASE
            WHEN date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) <= 10 THEN 'Short Wait (<10 Days)'
            WHEN date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) BETWEEN 11 AND 20 THEN 'Medium Wait (10-20 Days)'
            ELSE 'Long Wait (>20 Days)' END AS expected_wait_bucket
        FROM fact_orders
    ) GROUP BY 1
)
ORDER BY rate DESC, expected_wait_bucket
