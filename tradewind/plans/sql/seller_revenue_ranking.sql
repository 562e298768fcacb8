-- Every seller in the items ranked by item revenue; ties share a rank.
, per_seller AS (
    SELECT seller_id, count(*)::BIGINT AS items, sum(price)::DECIMAL(20, 2) AS revenue
    FROM fact_order_items GROUP BY 1
)
SELECT p.seller_id, s.seller_state, p.items, p.revenue,
    (rank() OVER (ORDER BY p.revenue DESC NULLS LAST))::INTEGER AS revenue_rank
FROM per_seller p LEFT JOIN dim_sellers s ON p.seller_id = s.seller_id
ORDER BY revenue_rank, p.seller_id
