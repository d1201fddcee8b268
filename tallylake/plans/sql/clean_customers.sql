SELECT customer_id, name, email, city, segment, signup_date, ingest_date FROM customers
