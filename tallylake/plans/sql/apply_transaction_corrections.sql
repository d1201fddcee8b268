, versions AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_date DESC) AS rn,
         min(ingest_date) OVER (PARTITION BY txn_id) AS first_ingest_date
  FROM clean_txn
)
SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, year, month, first_ingest_date
FROM versions WHERE rn = 1
