SELECT 'customers' AS table_name, max(ingest_date) AS snapshot_date, CAST(sum(copies) AS BIGINT) AS rows_read,
       CAST(sum(copies - 1) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected, true AS ok
FROM cust_checked
UNION ALL
SELECT 'accounts', max(ingest_date), CAST(sum(copies) AS BIGINT), CAST(sum(copies - 1) AS BIGINT),
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT), true
FROM acct_checked
UNION ALL
SELECT 'investments', max(ingest_date), CAST(sum(copies) AS BIGINT), CAST(sum(copies - 1) AS BIGINT),
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT), true
FROM trade_checked
