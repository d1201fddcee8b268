SELECT year, month, account_status, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount END) AS DECIMAL(32,2)) AS debit_total,
       CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount END) AS DECIMAL(32,2)) AS credit_total
FROM fact WHERE account_status IS NULL OR account_status <> 'ACTIVE'
GROUP BY year, month, account_status ORDER BY year, month, account_status NULLS FIRST
