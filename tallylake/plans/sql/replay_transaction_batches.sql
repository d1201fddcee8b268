, per_batch AS (
  SELECT ingest_date,
         CAST(sum(copies - 1) AS BIGINT) AS duplicates,
         CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected,
         CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS valid
  FROM txn_checked GROUP BY ingest_date
)
SELECT r.ingest_date, r.rows_read, p.duplicates, p.rejected, p.valid, CAST(0 AS BIGINT) AS new_rows, p.valid AS already_present
FROM (SELECT ingest_date, CAST(count(*) AS BIGINT) AS rows_read FROM txn_feed GROUP BY ingest_date) r
JOIN per_batch p ON r.ingest_date = p.ingest_date
