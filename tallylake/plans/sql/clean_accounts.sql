SELECT account_id, customer_id, account_type, open_date, balance, status, ingest_date FROM accounts
