-- Orders lost between checkout and payment approval.
SELECT count(*)::BIGINT AS total_checkouts,
    CASE WHEN count(*) > 0 THEN count(order_approved_at) END::BIGINT AS payments_successful,
    CASE WHEN count(*) > 0 THEN count(*) - count(order_approved_at) END::BIGINT AS drop_off_count,
    CASE WHEN count(*) > 0 THEN
        CAST(((20000 * (count(*) - count(order_approved_at)) + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(20, 2) AS VARCHAR) || '%'
    END AS drop_off_rate
FROM fact_orders
