-- Cleaned and loaded orders, customers and payments, rebuilt from the raw
-- exports: trimmed and lower-cased text, parsed timestamps, missing markers as
-- NULL, exact repeats once and keys held by different rows set aside.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
tokens AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS t
),
raw_ts AS (
    SELECT o.*, row_number() OVER () AS _rid,
        trim(o.order_purchase_timestamp, ws.chars) AS s1,
        trim(o.order_approved_at, ws.chars) AS s2,
        trim(o.order_delivered_carrier_date, ws.chars) AS s3,
        trim(o.order_delivered_customer_date, ws.chars) AS s4,
        trim(o.order_estimated_delivery_date, ws.chars) AS s5
    FROM shop_orders o, ws
),
ts_long AS (
    SELECT _rid, k, s FROM raw_ts
    UNPIVOT INCLUDE NULLS (s FOR k IN (s1, s2, s3, s4, s5))
),
ts_parsed AS (
    SELECT _rid, k,
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?( [+-][0-9]{4})?)?')
        THEN try_strptime(CASE WHEN length(s) = 10 THEN s || ' 00:00:00' ELSE substr(s, 1, 19) END, '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CASE WHEN s LIKE '%.%'
                THEN CAST(rpad(substr(regexp_extract(s, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
            - to_minutes(CASE WHEN length(s) > 10 AND substr(s, -5, 1) IN ('+', '-')
                THEN (CASE WHEN substr(s, -5, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(s, -4, 2) AS BIGINT) * 60 + CAST(substr(s, -2, 2) AS BIGINT))
                ELSE 0 END)
        END AS ts
    FROM ts_long
),
clean_orders AS (
    SELECT r.order_id, r.customer_id, r.order_status,
        max(CASE WHEN p.k = 's1' THEN p.ts END) AS order_purchase_timestamp,
        max(CASE WHEN p.k = 's2' THEN p.ts END) AS order_approved_at,
        max(CASE WHEN p.k = 's3' THEN p.ts END) AS order_delivered_carrier_date,
        max(CASE WHEN p.k = 's4' THEN p.ts END) AS order_delivered_customer_date,
        max(CASE WHEN p.k = 's5' THEN p.ts END) AS order_estimated_delivery_date
    FROM raw_ts r JOIN ts_parsed p USING (_rid)
    GROUP BY r._rid, r.order_id, r.customer_id, r.order_status
),
orders_typed AS (
    SELECT
        CASE WHEN n_id IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_id END AS order_id,
        CASE WHEN n_cust IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_cust END AS customer_id,
        CASE WHEN n_status IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_status END AS order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date,
        CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS INTEGER) AS delivery_days,
        CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS TINYINT) AS is_late
    FROM (
        SELECT c.*,
            nullif(nullif(lower(trim(order_id, ws.chars)), ''), 'nan') AS n_id,
            nullif(nullif(lower(trim(customer_id, ws.chars)), ''), 'nan') AS n_cust,
            nullif(nullif(lower(trim(order_status, ws.chars)), ''), 'nan') AS n_status
        FROM clean_orders c, ws
    )
),
orders_valid AS (
    SELECT DISTINCT * FROM orders_typed
    WHERE order_id IS NOT NULL AND length(order_id) <= 50
      AND (customer_id IS NULL OR length(customer_id) <= 50)
      AND (order_status IS NULL OR length(order_status) <= 50)
),
fact_orders AS (
    SELECT * FROM orders_valid QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
customers_norm AS (
    SELECT
        nullif(nullif(lower(trim(customer_id, ws.chars)), ''), 'nan') AS customer_id,
        nullif(nullif(lower(trim(customer_unique_id, ws.chars)), ''), 'nan') AS customer_unique_id,
        nullif(nullif(lower(trim(customer_zip_code_prefix, ws.chars)), ''), 'nan') AS zip,
        nullif(nullif(lower(trim(customer_city, ws.chars)), ''), 'nan') AS customer_city,
        nullif(nullif(lower(trim(customer_state, ws.chars)), ''), 'nan') AS customer_state
    FROM shoppers, ws
),
customers_typed AS (
    SELECT
        CASE WHEN customer_id IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN customer_unique_id IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE customer_unique_id END AS customer_unique_id,
        CASE WHEN zip IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE zip END AS zip_text,
        CASE WHEN customer_city IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE customer_city END AS customer_city,
        CASE WHEN customer_state IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE customer_state END AS customer_state
    FROM customers_norm
),
customers_valid AS (
    SELECT DISTINCT customer_id, customer_unique_id,
        CASE WHEN regexp_full_match(zip_text, '[0-9]+(\.0)?') THEN TRY_CAST(TRY_CAST(zip_text AS DECIMAL(38, 1)) AS INTEGER) END AS customer_zip_code_prefix,
        customer_city, customer_state
    FROM customers_typed
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
      AND length(customer_id) <= 50 AND length(customer_unique_id) <= 50
      AND (zip_text IS NULL OR (regexp_full_match(zip_text, '[0-9]+(\.0)?')
           AND TRY_CAST(TRY_CAST(zip_text AS DECIMAL(38, 1)) AS INTEGER) IS NOT NULL))
      AND (customer_city IS NULL OR length(customer_city) <= 100)
      AND (customer_state IS NULL OR length(customer_state) <= 5)
),
dim_customers AS (
    SELECT * FROM customers_valid QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
payments_typed AS (
    SELECT
        CASE WHEN n_order IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_order END AS order_id,
        payment_sequential,
        CASE WHEN n_type IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_type END AS payment_type,
        payment_installments,
        payment_value AS value_double,
        TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10, 2)) AS payment_value
    FROM (
        SELECT p.*,
            nullif(nullif(lower(trim(order_id, ws.chars)), ''), 'nan') AS n_order,
            nullif(nullif(lower(trim(payment_type, ws.chars)), ''), 'nan') AS n_type
        FROM order_payments p, ws
    )
),
fact_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM payments_typed
    WHERE (order_id IS NULL OR length(order_id) <= 50)
      AND (payment_type IS NULL OR length(payment_type) <= 50)
      AND (value_double IS NULL OR (payment_value IS NOT NULL AND NOT isnan(value_double)))
)
,
-- Loaded order lines: ids normalised, shipping limit parsed like the order
-- times, negative or missing prices dropped, prices in cents.
items_text AS (
    SELECT l.order_item_id, l.price AS price_double, l.freight_value AS freight_double,
        trim(l.shipping_limit_date, ws.chars) AS s,
        nullif(nullif(lower(trim(l.order_id, ws.chars)), ''), 'nan') AS n_order,
        nullif(nullif(lower(trim(l.product_id, ws.chars)), ''), 'nan') AS n_product,
        nullif(nullif(lower(trim(l.seller_id, ws.chars)), ''), 'nan') AS n_seller
    FROM order_lines l, ws
    WHERE l.price >= 0
),
items_typed AS (
    SELECT
        CASE WHEN n_order IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_order END AS order_id,
        order_item_id,
        CASE WHEN n_product IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_product END AS product_id,
        CASE WHEN n_seller IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_seller END AS seller_id,
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?( [+-][0-9]{4})?)?')
        THEN try_strptime(CASE WHEN length(s) = 10 THEN s || ' 00:00:00' ELSE substr(s, 1, 19) END, '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CASE WHEN s LIKE '%.%'
                THEN CAST(rpad(substr(regexp_extract(s, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
            - to_minutes(CASE WHEN length(s) > 10 AND substr(s, -5, 1) IN ('+', '-')
                THEN (CASE WHEN substr(s, -5, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(s, -4, 2) AS BIGINT) * 60 + CAST(substr(s, -2, 2) AS BIGINT))
                ELSE 0 END)
        END AS shipping_limit_date,
        price_double, freight_double,
        TRY_CAST(CAST(price_double AS VARCHAR) AS DECIMAL(10, 2)) AS price,
        TRY_CAST(CAST(freight_double AS VARCHAR) AS DECIMAL(10, 2)) AS freight_value
    FROM items_text
),
items_valid AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM items_typed
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND length(order_id) <= 50
      AND (product_id IS NULL OR length(product_id) <= 50)
      AND (seller_id IS NULL OR length(seller_id) <= 50)
      AND (price_double IS NULL OR (price IS NOT NULL AND NOT isnan(price_double)))
      AND (freight_double IS NULL OR (freight_value IS NOT NULL AND NOT isnan(freight_double)))
),
fact_order_items AS (
    SELECT * FROM items_valid QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
),
-- Loaded sellers, under the same rules as the customers.
sellers_typed AS (
    SELECT
        CASE WHEN n_id IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_id END AS seller_id,
        CASE WHEN n_zip IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_zip END AS zip_text,
        CASE WHEN n_city IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_city END AS seller_city,
        CASE WHEN n_state IN (SELECT unnest(t) FROM tokens) THEN NULL ELSE n_state END AS seller_state
    FROM (
        SELECT
            nullif(nullif(lower(trim(seller_id, ws.chars)), ''), 'nan') AS n_id,
            nullif(nullif(lower(trim(seller_zip_code_prefix, ws.chars)), ''), 'nan') AS n_zip,
            nullif(nullif(lower(trim(seller_city, ws.chars)), ''), 'nan') AS n_city,
            nullif(nullif(lower(trim(seller_state, ws.chars)), ''), 'nan') AS n_state
        FROM merchants, ws
    )
),
sellers_valid AS (
    SELECT DISTINCT seller_id,
        CASE WHEN regexp_full_match(zip_text, '[0-9]+(\.0)?') THEN TRY_CAST(TRY_CAST(zip_text AS DECIMAL(38, 1)) AS INTEGER) END AS seller_zip_code_prefix,
        seller_city, seller_state
    FROM sellers_typed
    WHERE seller_id IS NOT NULL AND length(seller_id) <= 50
      AND (zip_text IS NULL OR (regexp_full_match(zip_text, '[0-9]+(\.0)?')
           AND TRY_CAST(TRY_CAST(zip_text AS DECIMAL(38, 1)) AS INTEGER) IS NOT NULL))
      AND (seller_city IS NULL OR length(seller_city) <= 100)
      AND (seller_state IS NULL OR length(seller_state) <= 5)
),
dim_sellers AS (
    SELECT * FROM sellers_valid QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
)
