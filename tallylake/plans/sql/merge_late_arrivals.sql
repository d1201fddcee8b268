SELECT s.txn_id, s.ingest_date, s.txn_date, s.amount, s.year, s.month
FROM stored s JOIN (SELECT year, month, min(ingest_date) AS first_batch FROM stored GROUP BY year, month) f
  ON s.year = f.year AND s.month = f.month
WHERE s.ingest_date > f.first_batch
