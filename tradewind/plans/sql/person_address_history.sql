-- Unbroken runs of a person's orders with the same zip code and state.
, placed AS (
    SELECT customer_unique_id, customer_zip_code_prefix AS zip, customer_state AS state, order_purchase_timestamp AS bought, order_id
    FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
    WHERE order_purchase_timestamp IS NOT NULL
),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w
        OR state IS DISTINCT FROM lag(state) OVER w AS moved
    FROM placed WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)
),
numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) AS version FROM flagged
),
runs AS (
    SELECT customer_unique_id, version, any_value(zip) AS zip, any_value(state) AS state, min(bought) AS valid_from, count(*) AS orders
    FROM numbered GROUP BY 1, 2
)
SELECT customer_unique_id, version::INT AS version, zip AS customer_zip_code_prefix, state AS customer_state, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, orders
FROM runs
