-- Share of people with two or more orders.
, per AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM fact_orders o JOIN dim_customers c USING (customer_id) GROUP BY 1
)
SELECT count(*)::BIGINT AS persons, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_persons,
    ((20000 * count(*) FILTER (WHERE n >= 2) + count(*)) // nullif(2 * count(*), 0) / 100.0)::DECIMAL(5, 2) AS repeat_rate
FROM per
