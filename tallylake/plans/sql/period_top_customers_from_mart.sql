SELECT customer_id, CAST(sum(total_debit) AS DECIMAL(32,2)) AS total_spend
FROM monthly_spend WHERE (year = 2025 AND month >= 10) OR (year = 2026 AND month <= 6)
GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10
