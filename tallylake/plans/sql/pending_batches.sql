SELECT DISTINCT ingest_date FROM txn_feed ORDER BY ingest_date
