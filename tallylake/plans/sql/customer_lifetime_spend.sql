SELECT customer_id, segment, CAST(sum(total_debit) AS DECIMAL(32,2)) AS total_debit,
       CAST(sum(total_credit) AS DECIMAL(32,2)) AS total_credit, CAST(sum(txn_count) AS BIGINT) AS txn_count,
       CAST(count(DISTINCT (year, month)) AS BIGINT) AS active_months
FROM monthly_spend GROUP BY customer_id, segment
