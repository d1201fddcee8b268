, base AS (
  SELECT txn_id, account_id, strftime(txn_date, '%Y-%m-%d') AS txn_date, CAST(amount AS VARCHAR) AS amount,
         txn_type, category, merchant,
         ('0x' || substr(md5(txn_id), 1, 8))::BIGINT % 1000 AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY txn_date, account_id) AS rn FROM stored) WHERE rn = 1
), faulted AS (
  SELECT txn_id,
         CASE WHEN b BETWEEN 22 AND 27 THEN 'X' || account_id ELSE account_id END AS account_id,
         CASE WHEN b BETWEEN 8 AND 15 THEN strftime(CAST(txn_date AS DATE), '%d/%m/%Y') ELSE txn_date END AS txn_date,
         CASE WHEN b BETWEEN 0 AND 7 THEN NULL WHEN b BETWEEN 16 AND 21 THEN '-' || amount ELSE amount END AS amount,
         txn_type,
         CASE WHEN b BETWEEN 28 AND 37 AND category IS NOT NULL THEN upper(category) ELSE category END AS category,
         merchant,
         CASE WHEN b BETWEEN 0 AND 7 THEN 'null_amount' WHEN b BETWEEN 8 AND 15 THEN 'bad_date'
              WHEN b BETWEEN 16 AND 21 THEN 'negative_amount' WHEN b BETWEEN 22 AND 27 THEN 'orphan_account'
              WHEN b BETWEEN 28 AND 37 AND category IS NOT NULL THEN 'messy_category' END AS fault,
         b
  FROM base
)
SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, fault FROM faulted
UNION ALL
SELECT txn_id, account_id, txn_date, amount, txn_type, category, merchant, 'duplicate' FROM faulted WHERE b BETWEEN 38 AND 47
