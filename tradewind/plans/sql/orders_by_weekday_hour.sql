-- Order counts by purchase weekday (1 = Monday) and hour.
SELECT isodow(order_purchase_timestamp)::INTEGER AS weekday, hour(order_purchase_timestamp)::INTEGER AS hour,
    count(*)::BIGINT AS orders
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
