-- A series starts in a month whose previous month has no payment and lasts until the next gap.
, paid AS (
  SELECT account_id, customer_id, upper(merchant) AS merchant, make_date(year, month, 1) AS paid_in, amount
  FROM fact WHERE txn_type = 'DEBIT' AND merchant IS NOT NULL
),
months AS (SELECT DISTINCT account_id, merchant, paid_in FROM paid),
firsts AS (
  SELECT * FROM months m WHERE NOT EXISTS (
    SELECT 1 FROM months p WHERE p.account_id = m.account_id AND p.merchant = m.merchant AND p.paid_in = m.paid_in - INTERVAL 1 MONTH)
),
placed AS (SELECT p.*, f.paid_in AS first_month FROM paid p ASOF JOIN firsts f ON p.account_id = f.account_id AND p.merchant = f.merchant AND p.paid_in >= f.paid_in)
SELECT account_id, customer_id, merchant, first_month, max(paid_in) AS last_month, count(DISTINCT paid_in) AS months, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       max(paid_in) = (SELECT date_trunc('month', max(txn_date)) FROM fact) AS ongoing
FROM placed GROUP BY account_id, customer_id, merchant, first_month HAVING count(DISTINCT paid_in) >= 3
