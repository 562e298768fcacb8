-- People by the number of orders they placed.
, per AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS n
    FROM fact_orders o JOIN dim_customers c USING (customer_id) GROUP BY 1
)
SELECT n AS orders_per_person, count(*)::BIGINT AS persons FROM per GROUP BY 1 ORDER BY 1
