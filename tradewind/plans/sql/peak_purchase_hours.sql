-- Five busiest purchase hours with their share of all orders.
SELECT hour_of_day, total_orders,
    ((20000 * total_orders + n) // (2 * n) / 100.0)::DECIMAL(5, 2) AS volume_percentage
FROM (
    SELECT strftime(order_purchase_timestamp, '%H') AS hour_of_day, count(*)::BIGINT AS total_orders,
        sum(count(*)) OVER ()::BIGINT AS n
    FROM fact_orders GROUP BY 1
)
ORDER BY total_orders DESC, hour_of_day ASC NULLS LAST
LIMIT 5
