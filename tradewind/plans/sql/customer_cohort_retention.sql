-- Monthly cohorts of first-time buyers and the share ordering in later months.
, pm AS (
    SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp) AS m
    FROM fact_orders o JOIN dim_customers c USING (customer_id)
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(m) AS cohort FROM pm GROUP BY 1),
sizes AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY 1),
act AS (
    SELECT f.cohort, (year(pm.m) - year(f.cohort)) * 12 + month(pm.m) - month(f.cohort) AS months_since, count(*)::BIGINT AS active_persons
    FROM pm JOIN firsts f USING (customer_unique_id) GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since::INTEGER AS months_since, s.cohort_size, a.active_persons,
    ((20000 * a.active_persons + s.cohort_size) // (2 * s.cohort_size) / 100.0)::DECIMAL(5, 2) AS retention_pct
FROM act a JOIN sizes s USING (cohort) ORDER BY 1, 2
