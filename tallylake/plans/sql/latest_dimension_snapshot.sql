SELECT 'customer_feed' AS feed, max(ingest_date) AS ingest_date,
       CAST((SELECT count(*) FROM customer_feed WHERE ingest_date = (SELECT max(ingest_date) FROM customer_feed)) AS BIGINT) AS rows
FROM customer_feed
UNION ALL
SELECT 'account_feed', max(ingest_date),
       CAST((SELECT count(*) FROM account_feed WHERE ingest_date = (SELECT max(ingest_date) FROM account_feed)) AS BIGINT)
FROM account_feed
UNION ALL
SELECT 'trade_feed', max(ingest_date),
       CAST((SELECT count(*) FROM trade_feed WHERE ingest_date = (SELECT max(ingest_date) FROM trade_feed)) AS BIGINT)
FROM trade_feed
