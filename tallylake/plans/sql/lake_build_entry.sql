SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'accounts', CAST(count(*) AS BIGINT) FROM accounts
UNION ALL SELECT 'investments', CAST(count(*) AS BIGINT) FROM investments
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM stored
UNION ALL SELECT 'fact_transactions', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'monthly_spend_by_customer', CAST(count(*) AS BIGINT) FROM monthly_spend
UNION ALL SELECT 'category_summary_monthly', CAST(count(*) AS BIGINT) FROM category_monthly
UNION ALL SELECT 'account_summary', CAST(count(*) AS BIGINT) FROM account_mart
UNION ALL SELECT 'portfolio_summary', CAST(count(*) AS BIGINT) FROM portfolio
UNION ALL SELECT 'rejected_customers', CAST(count(*) AS BIGINT) FROM cust_checked WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'rejected_accounts', CAST(count(*) AS BIGINT) FROM acct_checked WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'rejected_investments', CAST(count(*) AS BIGINT) FROM trade_checked WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'rejected_transactions', CAST(count(*) AS BIGINT) FROM txn_checked WHERE reject_reason IS NOT NULL
