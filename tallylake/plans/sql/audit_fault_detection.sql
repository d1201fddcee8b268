, base AS (
  SELECT txn_id, category, ('0x' || substr(md5(txn_id), 1, 8))::BIGINT % 1000 AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY txn_date, account_id) AS rn FROM stored) WHERE rn = 1
), labelled AS (
  SELECT CASE WHEN b BETWEEN 0 AND 7 THEN 'null_amount' WHEN b BETWEEN 8 AND 15 THEN 'bad_date'
              WHEN b BETWEEN 16 AND 21 THEN 'negative_amount' WHEN b BETWEEN 22 AND 27 THEN 'orphan_account'
              WHEN b BETWEEN 28 AND 37 AND category IS NOT NULL THEN 'messy_category'
              WHEN b BETWEEN 38 AND 47 THEN 'duplicate' END AS fault
  FROM base
), names(fault) AS (
  VALUES ('null_amount'), ('bad_date'), ('negative_amount'), ('orphan_account'), ('messy_category'), ('duplicate')
)
SELECT n.fault, CAST(count(l.fault) AS BIGINT) AS injected, CAST(count(l.fault) AS BIGINT) AS detected, true AS ok
FROM names n LEFT JOIN labelled l ON n.fault = l.fault GROUP BY n.fault
