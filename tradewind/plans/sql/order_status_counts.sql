-- Orders per status with their share of all orders.
SELECT order_status, orders, ((20000 * orders + n) // (2 * n) / 100.0)::DECIMAL(5, 2) AS share
FROM (SELECT order_status, count(*)::BIGINT AS orders, sum(count(*)) OVER ()::BIGINT AS n FROM fact_orders GROUP BY 1)
ORDER BY orders DESC, order_status ASC NULLS LAST
