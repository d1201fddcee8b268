-- Every statement is worked back on its own from the balance and all later movements.
, flows AS (
  SELECT account_id, customer_id, year, month, count(*) AS txn_count,
       CAST(coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END), 0) AS DECIMAL(22,2)) AS total_debit,
       CAST(coalesce(sum(CASE WHEN txn_type <> 'DEBIT' THEN amount ELSE 0 END), 0) AS DECIMAL(22,2)) AS total_credit
  FROM fact GROUP BY ALL
)
SELECT f.account_id, f.customer_id, f.year, f.month,
       a.balance + (SELECT sum(g.total_debit - g.total_credit) FROM flows g
                    WHERE g.account_id = f.account_id AND (g.year, g.month) >= (f.year, f.month)) AS opening_balance,
       f.txn_count, f.total_debit, f.total_credit,
       a.balance + coalesce((SELECT sum(g.total_debit - g.total_credit) FROM flows g
                             WHERE g.account_id = f.account_id AND (g.year, g.month) > (f.year, f.month)), 0) AS closing_balance
FROM flows f JOIN accounts a USING (account_id)
