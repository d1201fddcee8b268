SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, year, month, ingest_date FROM clean_txn
