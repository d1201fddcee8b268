SELECT r.ingest_date, r.source_file, r.reject_reason, CAST(count(*) AS BIGINT) AS rejected,
       CAST((SELECT count(*) FROM txn_feed f WHERE f.source_file = r.source_file) AS BIGINT) AS rows_in_file
FROM txn_checked r WHERE r.reject_reason IS NOT NULL
GROUP BY r.ingest_date, r.source_file, r.reject_reason
