SELECT 'customers' AS table_name, customer_id AS record_key, ingest_date, reject_reason
FROM cust_checked WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'accounts', account_id, ingest_date, reject_reason FROM acct_checked WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'investments', investment_id, ingest_date, reject_reason FROM trade_checked WHERE reject_reason IS NOT NULL
