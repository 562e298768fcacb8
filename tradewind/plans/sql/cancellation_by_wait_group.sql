-- Cancellation rate for promised waits over 20 days against the rest.
SELECT expected_wait_group, count(*)::BIGINT AS total_orders,
    count(*) FILTER (WHERE order_status = 'canceled')::BIGINT AS canceled_orders,
    CAST(((20000 * count(*) FILTER (WHERE order_status = 'canceled') + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(20, 2) AS VARCHAR) || '%' AS cancel_rate
FROM (
    SELECT *, CASE
        WHEN date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) > 20 THEN 'Long Wait (>20 Days)'
        ELSE 'Short Wait (<20 Days)' END AS expected_wait_group
    FROM fact_orders
) GROUP BY 1
