-- The lake's layers computed from the four feeds in plain SQL (DuckDB dialect),
-- written independently of the Spark plans to check their results.
-- Each query file appends its own final SELECT to this WITH list.
WITH
cust_snap AS (
  SELECT * FROM customer_feed WHERE ingest_date = (SELECT max(ingest_date) FROM customer_feed)
),
cust_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY customer_id ORDER BY name NULLS FIRST, email NULLS FIRST,
                            city NULLS FIRST, segment NULLS FIRST, signup_date NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS copies
  FROM cust_snap WHERE customer_id IS NOT NULL
),
cust_checked AS (
  SELECT customer_id, name, email, city, segment, signup_date, ingest_date, copies,
         CASE WHEN NOT coalesce(regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_cast(signup_date AS DATE) IS NOT NULL, false)
              THEN 'invalid_signup_date' END AS reject_reason
  FROM cust_ranked WHERE rn = 1
  UNION ALL
  SELECT customer_id, name, email, city, segment, signup_date, ingest_date, 1, 'null_customer_id'
  FROM cust_snap WHERE customer_id IS NULL
),
customers AS (
  SELECT customer_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, trim(city, ' ') AS city,
         array_to_string(list_transform(string_split(trim(segment, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment,
         CAST(signup_date AS DATE) AS signup_date, ingest_date
  FROM cust_checked WHERE reject_reason IS NULL
),
acct_snap AS (
  SELECT * FROM account_feed WHERE ingest_date = (SELECT max(ingest_date) FROM account_feed)
),
acct_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY account_id ORDER BY customer_id NULLS FIRST, account_type NULLS FIRST,
                            open_date NULLS FIRST, balance NULLS FIRST, status NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY account_id) AS copies
  FROM acct_snap WHERE account_id IS NOT NULL
),
acct_checked AS (
  SELECT account_id, customer_id, account_type, open_date, balance, status, ingest_date, copies,
         CASE WHEN customer_id IS NULL THEN 'null_customer_id'
              WHEN NOT coalesce(regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_cast(open_date AS DATE) IS NOT NULL, false) THEN 'invalid_open_date'
              WHEN NOT coalesce(regexp_full_match(trim(balance, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                                AND try_cast(trim(balance, ' ') AS DECIMAL(14,2)) IS NOT NULL, false) THEN 'invalid_balance'
              WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan_customer'
         END AS reject_reason
  FROM acct_ranked WHERE rn = 1
  UNION ALL
  SELECT account_id, customer_id, account_type, open_date, balance, status, ingest_date, 1, 'null_account_id'
  FROM acct_snap WHERE account_id IS NULL
),
accounts AS (
  SELECT account_id, customer_id,
         array_to_string(list_transform(string_split(trim(account_type, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS account_type,
         CAST(open_date AS DATE) AS open_date, CAST(trim(balance, ' ') AS DECIMAL(14,2)) AS balance,
         upper(trim(status, ' ')) AS status, ingest_date
  FROM acct_checked WHERE reject_reason IS NULL
),
trade_snap AS (
  SELECT * FROM trade_feed WHERE ingest_date = (SELECT max(ingest_date) FROM trade_feed)
),
trade_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY investment_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST,
                            units NULLS FIRST, price NULLS FIRST, trade_date NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY investment_id) AS copies
  FROM trade_snap WHERE investment_id IS NOT NULL
),
trade_checked AS (
  SELECT investment_id, customer_id, product, units, price, trade_date, ingest_date, copies,
         CASE WHEN customer_id IS NULL THEN 'null_customer_id'
              WHEN NOT coalesce(regexp_full_match(trim(units, ' '), '[+-]?[0-9]+')
                                AND try_cast(trim(units, ' ') AS INTEGER) > 0, false) THEN 'invalid_units'
              WHEN NOT coalesce(regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                                AND try_cast(trim(price, ' ') AS DECIMAL(12,2)) > 0, false) THEN 'invalid_price'
              WHEN NOT coalesce(regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_cast(trade_date AS DATE) IS NOT NULL, false) THEN 'invalid_trade_date'
              WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan_customer'
         END AS reject_reason
  FROM trade_ranked WHERE rn = 1
  UNION ALL
  SELECT investment_id, customer_id, product, units, price, trade_date, ingest_date, 1, 'null_investment_id'
  FROM trade_snap WHERE investment_id IS NULL
),
investments AS (
  SELECT investment_id, customer_id,
         array_to_string(list_transform(string_split(trim(product, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product,
         CAST(trim(units, ' ') AS INTEGER) AS units, CAST(trim(price, ' ') AS DECIMAL(12,2)) AS price,
         CAST(trade_date AS DATE) AS trade_date, ingest_date
  FROM trade_checked WHERE reject_reason IS NULL
),
txn_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ingest_date, txn_id ORDER BY account_id NULLS FIRST, txn_date NULLS FIRST,
                            amount NULLS FIRST, txn_type NULLS FIRST, category NULLS FIRST, merchant NULLS FIRST,
                            source_file NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY ingest_date, txn_id) AS copies
  FROM txn_feed WHERE txn_id IS NOT NULL
),
txn_checked AS (
  SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, source_file, copies,
         CASE WHEN NOT coalesce(regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                                AND try_cast(trim(amount, ' ') AS DECIMAL(12,2)) IS NOT NULL, false)
                   THEN 'null_or_invalid_amount'
              WHEN try_cast(trim(amount, ' ') AS DECIMAL(12,2)) <= 0 THEN 'non_positive_amount'
              WHEN NOT coalesce(regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_cast(txn_date AS DATE) IS NOT NULL, false) THEN 'invalid_date'
              WHEN account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts) THEN 'orphan_account'
         END AS reject_reason
  FROM txn_ranked WHERE rn = 1
  UNION ALL
  SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, source_file, 1, 'null_txn_id'
  FROM txn_feed WHERE txn_id IS NULL
),
clean_txn AS (
  SELECT txn_id, account_id, CAST(txn_date AS DATE) AS txn_date,
         CAST(trim(amount, ' ') AS DECIMAL(12,2)) AS amount,
         upper(trim(txn_type, ' ')) AS txn_type,
         array_to_string(list_transform(string_split(trim(category, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
         trim(merchant, ' ') AS merchant,
         CAST(year(CAST(txn_date AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(txn_date AS DATE)) AS INTEGER) AS month,
         ingest_date
  FROM txn_checked WHERE reject_reason IS NULL
),
stored AS (
  SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, ingest_date, year, month
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, year, month ORDER BY ingest_date) AS rn FROM clean_txn)
  WHERE rn = 1
),
fact AS (
  SELECT s.txn_id, a.customer_id, s.account_id, s.txn_date, s.amount, s.txn_type, s.category, s.merchant,
         a.account_type, a.status AS account_status, c.segment, c.city, s.year, s.month
  FROM stored s JOIN accounts a ON s.account_id = a.account_id JOIN customers c ON a.customer_id = c.customer_id
),
monthly_spend AS (
  SELECT year, month, customer_id, segment, count(*) AS txn_count,
         CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_debit,
         CAST(sum(CASE WHEN txn_type <> 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_credit
  FROM fact GROUP BY year, month, customer_id, segment
),
category_monthly AS (
  SELECT year, month, category, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
         CAST(CAST((2 * CAST(sum(amount * 100) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(13,2)) AS avg_amount,
         max(amount) AS max_amount
  FROM fact GROUP BY year, month, category
),
account_mart AS (
  SELECT account_id, customer_id, account_type, account_status, count(*) AS txn_count,
         CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_debit,
         CAST(sum(CASE WHEN txn_type <> 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_credit,
         min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
  FROM fact GROUP BY account_id, customer_id, account_type, account_status
),
enriched_investments AS (
  SELECT i.investment_id, i.customer_id, i.product, i.units, i.price, i.trade_date, c.segment
  FROM investments i JOIN customers c ON i.customer_id = c.customer_id
),
portfolio AS (
  SELECT customer_id, segment, product, count(*) AS num_trades, CAST(sum(units) AS BIGINT) AS total_units,
         CAST(sum(units * price) AS DECIMAL(33,2)) AS total_invested,
         CAST(CAST((2 * CAST(sum(price * 100) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(13,2)) AS avg_price
  FROM enriched_investments GROUP BY customer_id, segment, product
)
