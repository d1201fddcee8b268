SELECT investment_id, customer_id, product, units, price, trade_date, ingest_date FROM investments
