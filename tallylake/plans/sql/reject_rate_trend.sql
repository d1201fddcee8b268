SELECT r.ingest_date, r.reject_reason, CAST(count(*) AS BIGINT) AS rejected, f.rows_read,
       round(100.0 * count(*) / f.rows_read, 3) AS pct_of_rows
FROM txn_checked r
JOIN (SELECT ingest_date, CAST(count(*) AS BIGINT) AS rows_read FROM txn_feed GROUP BY ingest_date) f
  ON r.ingest_date = f.ingest_date
WHERE r.reject_reason IS NOT NULL
GROUP BY r.ingest_date, r.reject_reason, f.rows_read
