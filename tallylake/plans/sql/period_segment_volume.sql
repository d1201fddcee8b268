SELECT CAST(month(txn_date) AS INTEGER) AS month, segment, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend
FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2025-07-01' AND txn_date < DATE '2026-01-01'
GROUP BY month(txn_date), segment ORDER BY month, segment NULLS FIRST
