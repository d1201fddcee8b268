SELECT table_name, ingest_date, reject_reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'transactions' AS table_name, ingest_date, reject_reason FROM txn_checked WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'customers', ingest_date, reject_reason FROM cust_checked WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'accounts', ingest_date, reject_reason FROM acct_checked WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'investments', ingest_date, reject_reason FROM trade_checked WHERE reject_reason IS NOT NULL
) GROUP BY table_name, ingest_date, reject_reason
