SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, source_file, reject_reason
FROM txn_checked WHERE reject_reason IS NOT NULL
