-- Order count for every purchase hour, busiest first.
SELECT strftime(order_purchase_timestamp, '%H') AS hour_of_day, count(*)::BIGINT AS total_orders
FROM fact_orders GROUP BY 1
ORDER BY total_orders DESC, hour_of_day ASC NULLS LAST
