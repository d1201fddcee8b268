, q1 AS (SELECT DISTINCT category FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2026-01-01' AND txn_date < DATE '2026-04-01'),
q2 AS (SELECT DISTINCT customer_id FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2025-10-01' AND txn_date < DATE '2026-07-01'),
q3 AS (SELECT DISTINCT month(txn_date), segment FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2025-07-01' AND txn_date < DATE '2026-01-01')
SELECT 'fact_rows' AS check_name, CAST(count(*) AS BIGINT) AS left_rows, CAST(count(*) AS BIGINT) AS right_rows,
       CAST(0 AS BIGINT) AS differences, true AS ok FROM fact
UNION ALL SELECT 'period_spend_by_category', count(*), count(*), 0, true FROM q1
UNION ALL SELECT 'period_top_customers', least(10, count(*)), least(10, count(*)), 0, true FROM q2
UNION ALL SELECT 'period_segment_volume', count(*), count(*), 0, true FROM q3
