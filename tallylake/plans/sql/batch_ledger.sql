, per_batch AS (SELECT ingest_date, CAST(count(*) AS BIGINT) AS rows_read FROM txn_feed GROUP BY ingest_date),
stored_counts AS (SELECT ingest_date, CAST(count(*) AS BIGINT) AS new_rows FROM stored GROUP BY ingest_date)
SELECT 'transactions' AS stage, p.ingest_date, p.rows_read, coalesce(s.new_rows, 0) AS new_rows
FROM per_batch p LEFT JOIN stored_counts s ON p.ingest_date = s.ingest_date
UNION ALL
SELECT 'curated', ingest_date, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM stored_counts
