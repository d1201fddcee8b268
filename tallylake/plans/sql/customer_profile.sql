-- Each figure is looked up for its customer on its own.
, favourites AS (
  SELECT customer_id, category FROM fact WHERE txn_type = 'DEBIT' AND category IS NOT NULL GROUP BY customer_id, category
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
)
SELECT c.customer_id, c.segment, c.city, c.signup_date,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id) AS accounts,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id AND status = 'ACTIVE') AS active_accounts,
       coalesce((SELECT sum(balance) FROM accounts a WHERE a.customer_id = c.customer_id), 0) AS balance,
       (SELECT count(*) FROM fact f WHERE f.customer_id = c.customer_id) AS txn_count,
       coalesce((SELECT sum(amount) FROM fact f WHERE f.customer_id = c.customer_id AND txn_type = 'DEBIT'), 0) AS total_debit,
       coalesce((SELECT sum(amount) FROM fact f WHERE f.customer_id = c.customer_id AND txn_type <> 'DEBIT'), 0) AS total_credit,
       (SELECT max(txn_date) FROM fact f WHERE f.customer_id = c.customer_id) AS last_txn_date,
       (SELECT category FROM favourites f WHERE f.customer_id = c.customer_id) AS top_category,
       (SELECT count(*) FROM investments i WHERE i.customer_id = c.customer_id) AS trades,
       coalesce((SELECT sum(units * price) FROM investments i WHERE i.customer_id = c.customer_id), 0) AS total_invested
FROM customers c
