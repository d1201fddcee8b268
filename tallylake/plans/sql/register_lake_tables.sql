SELECT 'fact_transactions' AS table_name, true AS partitioned,
       CAST(count(DISTINCT (year, month)) AS BIGINT) AS partitions, CAST(count(*) AS BIGINT) AS rows FROM fact
UNION ALL SELECT 'monthly_spend_by_customer', true, CAST(count(DISTINCT (year, month)) AS BIGINT), CAST(count(*) AS BIGINT) FROM monthly_spend
UNION ALL SELECT 'category_summary_monthly', true, CAST(count(DISTINCT (year, month)) AS BIGINT), CAST(count(*) AS BIGINT) FROM category_monthly
UNION ALL SELECT 'account_summary', false, CAST(0 AS BIGINT), CAST(count(*) AS BIGINT) FROM account_mart
UNION ALL SELECT 'portfolio_summary', false, CAST(0 AS BIGINT), CAST(count(*) AS BIGINT) FROM portfolio
UNION ALL SELECT 'fact_transactions_flat', false, CAST(0 AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
