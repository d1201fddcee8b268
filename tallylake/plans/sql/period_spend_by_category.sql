SELECT category, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend, CAST(count(*) AS BIGINT) AS txns
FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2026-01-01' AND txn_date < DATE '2026-04-01'
GROUP BY category ORDER BY total_spend DESC, category NULLS FIRST
