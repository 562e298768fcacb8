-- Orders per purchase day, cumulative total and trailing seven calendar days.
, daily AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, count(*)::BIGINT AS orders
    FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT d.purchase_date, d.orders,
    (SELECT sum(orders) FROM daily x WHERE x.purchase_date <= d.purchase_date)::BIGINT AS running_total,
    (SELECT sum(orders) FROM daily x WHERE x.purchase_date BETWEEN d.purchase_date - 6 AND d.purchase_date)::BIGINT AS orders_7d
FROM daily d ORDER BY 1
