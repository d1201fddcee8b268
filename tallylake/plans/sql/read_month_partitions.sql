SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, year, month FROM stored
WHERE (year = 2025 AND month = 12) OR (year = 2026 AND month IN (1, 7))
