SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend
FROM fact WHERE txn_type = 'DEBIT' AND txn_date >= DATE '2025-10-01' AND txn_date < DATE '2026-07-01'
GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10
